-- Periods of unchanged account attributes, each attribute keeping its last known value.
WITH pooled AS (
  SELECT clientAccount.id AS account_id, ingestion_ts AS ts, max(clientAccount.tradeName) AS trade_name,
    max(clientAccount.vatNumber) AS vat_number, max(clientAccount.countryCode) AS country_code, max(lower(status)) AS status
  FROM partner_snapshots WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL GROUP BY ALL
),
known AS (
  SELECT account_id, ts, last_value(trade_name IGNORE NULLS) OVER w AS trade_name, last_value(vat_number IGNORE NULLS) OVER w AS vat_number,
    last_value(country_code IGNORE NULLS) OVER w AS country_code, last_value(status IGNORE NULLS) OVER w AS status
  FROM pooled WINDOW w AS (PARTITION BY account_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes AS (
  SELECT * FROM known
  WINDOW w AS (PARTITION BY account_id ORDER BY ts)
  QUALIFY row_number() OVER w = 1 OR trade_name IS DISTINCT FROM lag(trade_name) OVER w OR vat_number IS DISTINCT FROM lag(vat_number) OVER w
    OR country_code IS DISTINCT FROM lag(country_code) OVER w OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT account_id, trade_name, vat_number, country_code, status, ts AS valid_from,
  lead(ts) OVER (PARTITION BY account_id ORDER BY ts) AS valid_to
FROM changes
