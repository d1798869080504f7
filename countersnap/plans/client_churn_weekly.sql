-- Per ISO week (Monday, UTC days): active accounts, gained and lost vs the week before.
WITH a AS (
  SELECT DISTINCT clientAccount.id AS account_id,
    CAST(date_trunc('week', CAST(timezone('UTC', ingestion_ts) AS DATE)) AS DATE) AS wk
  FROM partner_snapshots WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS DATE) AS wk FROM a
)
SELECT w.wk AS week_start,
  (SELECT count(*) FROM a WHERE a.wk = w.wk) AS active,
  (SELECT count(*) FROM a WHERE a.wk = w.wk AND a.account_id NOT IN (SELECT account_id FROM a p WHERE p.wk = CAST(w.wk - INTERVAL 7 DAY AS DATE))) AS gained,
  (SELECT count(*) FROM a p WHERE p.wk = CAST(w.wk - INTERVAL 7 DAY AS DATE) AND p.account_id NOT IN (SELECT account_id FROM a c WHERE c.wk = w.wk)) AS lost
FROM weeks w
