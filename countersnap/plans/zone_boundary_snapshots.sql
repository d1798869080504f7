-- Batch instants whose UTC and Madrid calendar days differ.
SELECT ingestion_ts, CAST(timezone('UTC', ingestion_ts) AS DATE) AS utc_date, CAST(timezone('Europe/Madrid', ingestion_ts) AS DATE) AS madrid_date,
  count(*) AS rows, count(DISTINCT clientAccount.tradeName) AS clients
FROM partner_snapshots WHERE ingestion_ts IS NOT NULL
GROUP BY ingestion_ts HAVING CAST(timezone('UTC', ingestion_ts) AS DATE) != CAST(timezone('Europe/Madrid', ingestion_ts) AS DATE)
