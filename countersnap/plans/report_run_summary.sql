-- Per requested run: rows of its report (openings in its zone plus its carried rows), carried rows, distinct clients.
WITH zones AS (SELECT DISTINCT coalesce(zone, 'UTC') AS zone FROM report_runs),
days AS (
  SELECT DISTINCT z.zone, clientAccount.tradeName AS client, CAST(timezone(z.zone, ingestion_ts) AS DATE) AS date
  FROM partner_snapshots, zones z
  WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL
),
runs AS (SELECT run_id, as_of, coalesce(zone, 'UTC') AS zone, null_to_zero FROM report_runs),
carried AS (
  SELECT r.run_id, d.client FROM runs r JOIN days d ON d.zone = r.zone AND d.date = r.as_of - INTERVAL 1 DAY
  WHERE NOT EXISTS (SELECT 1 FROM days t WHERE t.zone = r.zone AND t.client = d.client AND t.date = r.as_of)
),
report AS (
  SELECT r.run_id, d.client FROM runs r JOIN days d ON d.zone = r.zone
  UNION ALL
  SELECT run_id, client FROM carried
)
SELECT r.run_id, r.as_of, r.zone, r.null_to_zero,
  (SELECT count(*) FROM report x WHERE x.run_id = r.run_id) AS rows,
  (SELECT count(*) FROM carried c WHERE c.run_id = r.run_id) AS carried_rows,
  (SELECT count(DISTINCT client) FROM report x WHERE x.run_id = r.run_id) AS clients
FROM runs r
