-- Stand-in rows dated 2024-03-10 for clients seen on 2024-03-09 (UTC) but not on 2024-03-10.
WITH wide AS (
  SELECT
    clientAccount.tradeName AS client,
    ingestion_ts AS ingested_at,
    CAST(timezone('UTC', ingestion_ts) AS DATE) AS date,
    id,
    counters,
    list_max(list_transform(counters, lambda e: CASE WHEN e.source = 'accounting_entries_review_pending' THEN e.count END)) AS accounting_entries_review_pending,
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
  WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL
),
closing_yesterday AS (
  SELECT * FROM wide WHERE date = DATE '2024-03-09'
  QUALIFY row_number() OVER (PARTITION BY client ORDER BY ingested_at DESC, id DESC NULLS LAST, counters DESC NULLS LAST) = 1
)
SELECT client, ingested_at, DATE '2024-03-10' AS date, accounting_entries_review_pending, accounting_assets_pending, banking_reconcile_pending, banking_account_sync_error, banking_account_sync_pending, contact_contact_new, contact_pending_review, invoicing_expense_pending, invoicing_inbox_new, invoicing_invoice_pending, invoicing_scan_pending, invoicing_scan_accountant_consumed, invoicing_purchase_count FROM closing_yesterday c
WHERE NOT EXISTS (SELECT 1 FROM wide w WHERE w.client = c.client AND w.date = DATE '2024-03-10')
