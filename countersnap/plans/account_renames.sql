-- Accounts with two or more distinct trade names: per account and name, first and last instant and rows.
WITH r AS (
  SELECT clientAccount.id AS account_id, clientAccount.tradeName AS trade_name, ingestion_ts
  FROM partner_snapshots WHERE clientAccount.id IS NOT NULL AND clientAccount.tradeName IS NOT NULL
),
g AS (
  SELECT account_id, trade_name, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen, count(*) AS snapshots
  FROM r GROUP BY account_id, trade_name
)
SELECT *, CAST(count(*) OVER (PARTITION BY account_id) AS INTEGER) AS names FROM g
QUALIFY count(*) OVER (PARTITION BY account_id) >= 2
