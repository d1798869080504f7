-- Batches with fewer than half the accounts of the median of the 10 preceding batches.
WITH b AS (
  SELECT ingestion_ts, count(DISTINCT clientAccount.id) AS n FROM partner_snapshots WHERE ingestion_ts IS NOT NULL GROUP BY 1
),
w AS (SELECT ingestion_ts, n, median(n) OVER (ORDER BY ingestion_ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline FROM b)
SELECT ingestion_ts, n, CAST(baseline AS DOUBLE) AS baseline, n / baseline AS ratio FROM w WHERE n < baseline / 2
