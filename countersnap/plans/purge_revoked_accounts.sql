-- Snapshots without the accounts that were revoked at least 30 days before 2024-04-08.
WITH seen AS (
  SELECT clientAccount.id AS account, id, ingestion_ts AS ts, lower(status) AS status FROM partner_snapshots WHERE clientAccount.id IS NOT NULL
),
purged AS (
  SELECT account FROM seen s GROUP BY account
  HAVING max(ts) <= TIMESTAMPTZ '2024-03-09 00:00:00+00' AND bool_and(status = 'revoked') FILTER (
    ts = (SELECT max(ts) FROM seen x WHERE x.account = s.account AND x.status IS NOT NULL) AND status IS NOT NULL)
)
SELECT * FROM partner_snapshots
WHERE NOT coalesce(clientAccount.id IN (SELECT account FROM purged), false)
  AND NOT coalesce(clientAccount.id IS NULL AND id IN (SELECT id FROM seen WHERE id IS NOT NULL AND account IN (SELECT account FROM purged)), false)
