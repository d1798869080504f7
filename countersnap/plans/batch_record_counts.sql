-- Rows per landing key, with distinct rows and the batch instant.
WITH g AS (SELECT *, count(*) AS copies FROM partner_snapshots GROUP BY ALL)
SELECT landing_key, min(ingestion_ts) AS ingestion_ts, sum(copies)::BIGINT AS records, count(*) AS distinct_records
FROM g GROUP BY landing_key
