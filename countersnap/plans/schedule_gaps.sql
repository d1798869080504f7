-- UTC calendar days inside the history without any batch, with their run.
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', ingestion_ts) AS DATE) AS day FROM partner_snapshots WHERE ingestion_ts IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
m AS (SELECT date FROM cal WHERE date NOT IN (SELECT day FROM d)),
g AS (SELECT date, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS grp FROM m)
SELECT date, min(date) OVER (PARTITION BY grp) AS gap_start, CAST(count(*) OVER (PARTITION BY grp) AS INTEGER) AS gap_days FROM g
