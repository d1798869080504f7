-- Trade names used by two or more account ids.
WITH r AS (
  SELECT clientAccount.tradeName AS trade_name, clientAccount.id AS account_id, ingestion_ts
  FROM partner_snapshots WHERE clientAccount.tradeName IS NOT NULL AND clientAccount.id IS NOT NULL
),
i AS (SELECT trade_name, ingestion_ts, count(DISTINCT account_id) AS n FROM r WHERE ingestion_ts IS NOT NULL GROUP BY ALL)
SELECT trade_name, count(DISTINCT account_id) AS accounts, count(*) AS snapshots,
  coalesce((SELECT max(n) FROM i WHERE i.trade_name = r.trade_name), 0) AS max_same_instant
FROM r GROUP BY trade_name HAVING count(DISTINCT account_id) >= 2
