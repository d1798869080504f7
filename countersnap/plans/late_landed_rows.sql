-- Landing keys with rows landed after 06:00 UTC of the day after their UTC day.
WITH s AS (
  SELECT landing_key, ingestion_ts, landed_at,
    landed_at > (CAST(CAST(timezone('UTC', ingestion_ts) AS DATE) + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC') AS late
  FROM partner_snapshots WHERE ingestion_ts IS NOT NULL
)
SELECT landing_key, min(ingestion_ts) AS ingestion_ts, max(landed_at) AS landed_at, count(*) FILTER (WHERE late) AS late_rows,
  CAST(floor((epoch_us(max(landed_at)) - epoch_us(min(ingestion_ts))) / 3600000000.0) AS BIGINT) AS lag_hours
FROM s GROUP BY landing_key HAVING count(*) FILTER (WHERE late) > 0
