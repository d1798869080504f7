-- Every waiting item numbered by arrival; the last ones, as many as the final value, are pending.
WITH vals AS (
  SELECT clientAccount.id AS account_id, c.source AS source, ingestion_ts AS ts, greatest(max(c.count), 0) AS v
  FROM (SELECT clientAccount, ingestion_ts, unnest(counters) AS c FROM partner_snapshots)
  WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL AND c.count IS NOT NULL
    AND c.source IN (SELECT source FROM counter_sources WHERE position IS NOT NULL)
  GROUP BY ALL
),
arrivals AS (
  SELECT *, greatest(v - coalesce(lag(v) OVER (PARTITION BY account_id, source ORDER BY ts), 0), 0) AS came FROM vals
),
numbered AS (
  SELECT *, sum(came) OVER (PARTITION BY account_id, source ORDER BY ts) AS upto,
    sum(came) OVER (PARTITION BY account_id, source) - last_value(v) OVER (
      PARTITION BY account_id, source ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS finished
  FROM arrivals
)
SELECT account_id, source, CAST(ts AS DATE) AS arrived_on, CAST(sum(upto - greatest(upto - came, finished)) AS BIGINT) AS items
FROM numbered WHERE came > 0 AND upto > finished GROUP BY 1, 2, 3
