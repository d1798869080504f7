-- Known counter sources reported (UTC day of the snapshot) before their introduced_on date.
WITH r AS (
  SELECT row_number() OVER () AS rid, ingestion_ts, counters FROM partner_snapshots WHERE ingestion_ts IS NOT NULL
),
e AS (SELECT rid, ingestion_ts, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, unnest(counters) AS el FROM r)
SELECT c.source, c.introduced_on, count(*) AS elements, count(DISTINCT e.rid) AS snapshots,
  min(e.ingestion_ts) AS first_seen, max(e.ingestion_ts) AS last_seen
FROM e JOIN counter_sources c ON c.source = e.el.source
WHERE e.date < c.introduced_on
GROUP BY c.source, c.introduced_on
