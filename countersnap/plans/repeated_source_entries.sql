-- Per row, sources named by two or more non-null counter elements.
WITH r AS (SELECT row_number() OVER () AS rid, landing_key, id, ingestion_ts, counters FROM partner_snapshots),
e AS (SELECT rid, landing_key, id, ingestion_ts, unnest(counters) AS e FROM r)
SELECT landing_key, id, ingestion_ts, e.source AS source, CAST(count(*) AS INTEGER) AS entries,
  CAST(count(DISTINCT e.count) AS INTEGER) AS distinct_counts, max(e.count) AS max_count
FROM e WHERE e IS NOT NULL AND e.source IS NOT NULL
GROUP BY rid, landing_key, id, ingestion_ts, e.source HAVING count(*) >= 2
