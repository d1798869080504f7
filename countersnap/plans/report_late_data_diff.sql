-- Report rows (as_of 2024-03-10, UTC) that differ between rows landed by 2024-03-10 06:00 UTC and all rows.
WITH b AS (
  WITH w AS (
    SELECT clientAccount.tradeName AS client, ingestion_ts AS ingested_at, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, id, counters, list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'accounting_entries_review_pending' THEN e.count END)) AS accounting_entries_review_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'accounting_assets_pending' THEN e.count END)) AS accounting_assets_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'banking_reconcile_pending' THEN e.count END)) AS banking_reconcile_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'banking_account_sync_error' THEN e.count END)) AS banking_account_sync_error,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'banking_account_sync_pending' THEN e.count END)) AS banking_account_sync_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'contact_contact_new' THEN e.count END)) AS contact_contact_new,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'contact_pending_review' THEN e.count END)) AS contact_pending_review,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_expense_pending' THEN e.count END)) AS invoicing_expense_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_inbox_new' THEN e.count END)) AS invoicing_inbox_new,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_invoice_pending' THEN e.count END)) AS invoicing_invoice_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_scan_pending' THEN e.count END)) AS invoicing_scan_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_scan_accountant_consumed' THEN e.count END)) AS invoicing_scan_accountant_consumed,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_purchase_count' THEN e.count END)) AS invoicing_purchase_count
    FROM partner_snapshots
    WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL AND landed_at <= TIMESTAMPTZ '2024-03-10 06:00:00+00'
  ),
  o AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY client, date ORDER BY ingested_at ASC, id ASC NULLS FIRST, counters ASC NULLS FIRST) = 1),
  y AS (SELECT * FROM w WHERE date = DATE '2024-03-09'
        QUALIFY row_number() OVER (PARTITION BY client ORDER BY ingested_at DESC, id DESC NULLS LAST, counters DESC NULLS LAST) = 1)
  SELECT client, date, ingested_at FROM o
  UNION ALL
  SELECT client, DATE '2024-03-10', ingested_at FROM y
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.client = y.client AND w.date = DATE '2024-03-10')
),
a AS (
  WITH w AS (
    SELECT clientAccount.tradeName AS client, ingestion_ts AS ingested_at, CAST(timezone('UTC', ingestion_ts) AS DATE) AS date, id, counters, list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'accounting_entries_review_pending' THEN e.count END)) AS accounting_entries_review_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'accounting_assets_pending' THEN e.count END)) AS accounting_assets_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'banking_reconcile_pending' THEN e.count END)) AS banking_reconcile_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'banking_account_sync_error' THEN e.count END)) AS banking_account_sync_error,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'banking_account_sync_pending' THEN e.count END)) AS banking_account_sync_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'contact_contact_new' THEN e.count END)) AS contact_contact_new,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'contact_pending_review' THEN e.count END)) AS contact_pending_review,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_expense_pending' THEN e.count END)) AS invoicing_expense_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_inbox_new' THEN e.count END)) AS invoicing_inbox_new,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_invoice_pending' THEN e.count END)) AS invoicing_invoice_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_scan_pending' THEN e.count END)) AS invoicing_scan_pending,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_scan_accountant_consumed' THEN e.count END)) AS invoicing_scan_accountant_consumed,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'invoicing_purchase_count' THEN e.count END)) AS invoicing_purchase_count
    FROM partner_snapshots
    WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL AND TRUE
  ),
  o AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY client, date ORDER BY ingested_at ASC, id ASC NULLS FIRST, counters ASC NULLS FIRST) = 1),
  y AS (SELECT * FROM w WHERE date = DATE '2024-03-09'
        QUALIFY row_number() OVER (PARTITION BY client ORDER BY ingested_at DESC, id DESC NULLS LAST, counters DESC NULLS LAST) = 1)
  SELECT client, date, ingested_at FROM o
  UNION ALL
  SELECT client, DATE '2024-03-10', ingested_at FROM y
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.client = y.client AND w.date = DATE '2024-03-10')
)
SELECT coalesce(b.client, a.client) AS client, coalesce(b.date, a.date) AS date,
  CASE WHEN b.client IS NULL THEN 'added' WHEN a.client IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.ingested_at AS ingested_at_before, a.ingested_at AS ingested_at_after
FROM b FULL OUTER JOIN a ON a.client = b.client AND a.date = b.date
WHERE b.client IS NULL OR a.client IS NULL OR a.ingested_at != b.ingested_at
