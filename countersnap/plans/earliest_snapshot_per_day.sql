-- Whole first valid snapshot of each client and UTC day.
SELECT clientAccount.tradeName AS client, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, id, clientAccount, status, createdAt, counters, note, ingestion_ts, landing_key
FROM partner_snapshots
WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client, date ORDER BY ingestion_ts ASC, id ASC NULLS FIRST, clientAccount ASC NULLS FIRST, status ASC NULLS FIRST, createdAt ASC NULLS FIRST, counters ASC NULLS FIRST, note ASC NULLS FIRST, landing_key ASC NULLS FIRST) = 1
