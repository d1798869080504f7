-- Accounts whose latest UTC day on or before 2024-03-10 is before 2024-03-07.
WITH l AS (
  SELECT clientAccount.id AS account_id, CAST(timezone('UTC', ingestion_ts) AS DATE) AS last_date, status AS last_status, clientAccount.tradeName AS last_name
  FROM partner_snapshots
  WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL AND CAST(timezone('UTC', ingestion_ts) AS DATE) <= DATE '2024-03-10'
  QUALIFY row_number() OVER (PARTITION BY clientAccount.id ORDER BY ingestion_ts DESC, status NULLS FIRST, clientAccount.tradeName NULLS FIRST) = 1
)
SELECT account_id, last_date, CAST(DATE '2024-03-10' - last_date AS INTEGER) AS days_silent, last_status, last_name
FROM l WHERE last_date < DATE '2024-03-07'
