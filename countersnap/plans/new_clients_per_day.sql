-- Accounts first seen each UTC day; placeholder ('mi empresa') and unnamed first names.
WITH f AS (
  SELECT clientAccount.id AS account_id, ingestion_ts, clientAccount.tradeName AS name
  FROM partner_snapshots WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY clientAccount.id ORDER BY ingestion_ts, clientAccount.tradeName NULLS FIRST) = 1
)
SELECT CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, count(*) AS new_accounts,
  count(*) FILTER (WHERE lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 'mi empresa') AS placeholder_names,
  count(*) FILTER (WHERE name IS NULL OR name = '') AS unnamed
FROM f GROUP BY 1
