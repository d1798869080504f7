-- Rows occurring two or more times, identical in every column.
SELECT landing_key, id, ingestion_ts, copies
FROM (SELECT *, count(*) AS copies FROM partner_snapshots GROUP BY ALL) WHERE copies >= 2
