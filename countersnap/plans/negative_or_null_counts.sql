-- Per source: elements, null and negative counts. Elements without a source are only counted.
WITH e AS (SELECT unnest(counters) AS e FROM partner_snapshots),
named AS (SELECT e.source AS source, CASE WHEN e.source IS NOT NULL THEN e.count END AS n FROM e)
SELECT source, count(*) AS elements, count(*) FILTER (WHERE source IS NOT NULL AND n IS NULL) AS null_counts,
  count(*) FILTER (WHERE n < 0) AS negative_counts, min(n) AS min_count, max(n) AS max_count
FROM named GROUP BY source
