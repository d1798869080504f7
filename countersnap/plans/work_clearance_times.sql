-- Runs of values above 0 per account and source, found by numbering the values that are not.
WITH vals AS (
  SELECT clientAccount.id AS account, c.source AS source, ingestion_ts AS ts, max(c.count) AS v
  FROM (SELECT clientAccount, ingestion_ts, unnest(counters) AS c FROM partner_snapshots)
  WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL AND c.count IS NOT NULL
    AND c.source IN (SELECT source FROM counter_sources WHERE position IS NOT NULL)
  GROUP BY ALL
),
runs AS (
  SELECT *, count(CASE WHEN v <= 0 THEN 1 END) OVER (PARTITION BY account, source ORDER BY ts) AS run FROM vals
),
spans AS (
  SELECT source, min(CASE WHEN v > 0 THEN ts END) AS started,
    (SELECT min(n.ts) FROM runs n WHERE n.account = r.account AND n.source = r.source AND n.run = r.run + 1) AS cleared
  FROM runs r GROUP BY account, source, run HAVING started IS NOT NULL
)
SELECT source, CAST(date_trunc('month', started) AS DATE) AS month, count(*) AS episodes, count(cleared) AS cleared,
  median((epoch_us(cleared) - epoch_us(started)) / 3.6e9) AS median_hours, max((epoch_us(cleared) - epoch_us(started)) / 3.6e9) AS max_hours
FROM spans GROUP BY 1, 2
