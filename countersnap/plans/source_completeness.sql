-- Per UTC day and reported source: rows, rows reporting the counter, share.
WITH r AS (SELECT CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, counters FROM partner_snapshots WHERE ingestion_ts IS NOT NULL),
src AS (SELECT source FROM counter_sources WHERE position IS NOT NULL),
f AS (
  SELECT r.date, src.source,
    coalesce(len(list_filter(r.counters, lambda e: e.source = src.source AND e.count IS NOT NULL)), 0) > 0 AS rep
  FROM r CROSS JOIN src
)
SELECT date, source, count(*) AS snapshots, count(*) FILTER (WHERE rep) AS reporting,
  count(*) FILTER (WHERE rep) / count(*) AS share
FROM f GROUP BY date, source
