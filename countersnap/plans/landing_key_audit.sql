-- Each landing key's day and epoch checked against its rows' instants.
WITH k AS (
  SELECT *, CAST(strptime(regexp_extract(landing_key, '(?:^|/)(\d{8})/', 1), '%Y%m%d') AS DATE) AS key_day,
    CAST(regexp_extract(landing_key, '(?:^|/)(\d+)_\d+\.parquet$', 1) AS BIGINT) AS key_epoch
  FROM partner_snapshots
)
SELECT landing_key, key_day, key_epoch, count(*) AS rows, count(*) FILTER (WHERE ingestion_ts IS NULL) AS null_ts,
  count(*) FILTER (WHERE ingestion_ts IS NOT NULL AND floor(epoch_us(ingestion_ts) / 1000000) != key_epoch) AS ts_mismatch,
  to_timestamp(key_epoch) AS recovered_ts,
  key_day != CAST(timezone('Europe/Madrid', to_timestamp(key_epoch)) AS DATE) AS late,
  max(landed_at) AS max_landed_at
FROM k GROUP BY landing_key, key_day, key_epoch
