-- Counter source names outside the reported list, with counts and near matches.
WITH r AS (SELECT row_number() OVER () AS rid, ingestion_ts, counters FROM partner_snapshots),
e AS (SELECT rid, ingestion_ts, unnest(counters) AS e FROM r),
f AS (SELECT rid, ingestion_ts, e.source AS source FROM e WHERE e IS NOT NULL AND e.source IS NOT NULL),
pos AS (SELECT source FROM counter_sources WHERE position IS NOT NULL)
SELECT f.source, count(*) AS elements, count(DISTINCT rid) AS snapshots,
  f.source IN (SELECT source FROM counter_sources) AS known,
  (SELECT max(p.source) FROM pos p WHERE p.source = replace(lower(trim(f.source)), '-', '_')) AS near_match,
  min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen
FROM f WHERE f.source NOT IN (SELECT source FROM pos) GROUP BY f.source
