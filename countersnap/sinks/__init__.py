"""Writers: landing appends, compaction with staged publish, CSV and display exports."""
