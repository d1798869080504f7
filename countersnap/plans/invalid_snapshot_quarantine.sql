-- Rows without client, trade name or instant, with the reason.
SELECT CASE WHEN clientAccount IS NULL OR clientAccount.tradeName IS NULL THEN 'no_client' ELSE 'no_timestamp' END AS reason, *
FROM partner_snapshots WHERE clientAccount.tradeName IS NULL OR ingestion_ts IS NULL
