-- One row per counter element of every valid snapshot; empty or null lists give one null row.
SELECT clientAccount.tradeName AS client, ingestion_ts AS ingested_at, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date,
  e.source AS source, e.count AS count
FROM partner_snapshots
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(counters) > 0 THEN counters ELSE [NULL] END) AS e) ON TRUE
WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL
