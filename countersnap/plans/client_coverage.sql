-- Per account: first/last UTC day, days seen and missed, longest gap, rows, names.
WITH v AS (
  SELECT clientAccount.id AS account_id, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, clientAccount.tradeName AS name
  FROM partner_snapshots WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL
),
d AS (SELECT DISTINCT account_id, date FROM v),
g AS (SELECT account_id, date, lead(date) OVER (PARTITION BY account_id ORDER BY date) - date - 1 AS gap FROM d)
SELECT a.account_id, a.first_date, a.last_date, a.days_seen,
  CAST(a.last_date - a.first_date + 1 - a.days_seen AS INTEGER) AS days_missed,
  CAST(coalesce(gg.longest, 0) AS INTEGER) AS longest_gap, a.snapshots, a.names
FROM (SELECT account_id, min(date) AS first_date, max(date) AS last_date, CAST(count(DISTINCT date) AS INTEGER) AS days_seen,
        count(*) AS snapshots, CAST(count(DISTINCT name) AS INTEGER) AS names FROM v GROUP BY account_id) a
LEFT JOIN (SELECT account_id, max(gap) AS longest FROM g GROUP BY account_id) gg USING (account_id)
