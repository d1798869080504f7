-- Whole last valid snapshot of each client and UTC day.
SELECT clientAccount.tradeName AS client, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, id, clientAccount, status, createdAt, counters, note, ingestion_ts, landing_key
FROM partner_snapshots
WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client, date ORDER BY ingestion_ts DESC, id DESC NULLS LAST, clientAccount DESC NULLS LAST, status DESC NULLS LAST, createdAt DESC NULLS LAST, counters DESC NULLS LAST, note DESC NULLS LAST, landing_key DESC NULLS LAST) = 1
