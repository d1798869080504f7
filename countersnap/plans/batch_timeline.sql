-- One row per batch instant: rows, names, accounts, files, Madrid day, landing delay.
SELECT ingestion_ts, CAST(timezone('Europe/Madrid', ingestion_ts) AS DATE) AS madrid_day, count(*) AS rows,
  count(DISTINCT clientAccount.tradeName) AS clients, count(DISTINCT clientAccount.id) AS accounts,
  count(DISTINCT landing_key) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  CAST(floor((epoch_us(max(landed_at)) - epoch_us(ingestion_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM partner_snapshots WHERE ingestion_ts IS NOT NULL GROUP BY ingestion_ts
