-- Snapshots but those before 2024-03-09 that are not the first of their account, name and day.
SELECT * FROM partner_snapshots s
WHERE ingestion_ts IS NULL OR ingestion_ts >= TIMESTAMPTZ '2024-03-09 00:00:00+00'
  OR (clientAccount.tradeName IS NOT NULL AND (clientAccount.id, clientAccount.tradeName, CAST(ingestion_ts AS DATE), ingestion_ts) IN (
    SELECT (clientAccount.id, clientAccount.tradeName, CAST(ingestion_ts AS DATE), min(ingestion_ts)) FROM partner_snapshots GROUP BY clientAccount.id, clientAccount.tradeName, CAST(ingestion_ts AS DATE)))
