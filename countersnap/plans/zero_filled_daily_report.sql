-- Daily report for as_of 2024-03-10 in UTC with absent counters as 0.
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
opening AS (
  SELECT * FROM wide
  QUALIFY row_number() OVER (PARTITION BY client, date ORDER BY ingested_at ASC, id ASC NULLS FIRST, counters ASC NULLS FIRST) = 1
),
closing_yesterday AS (
  SELECT * FROM wide WHERE date = CAST(DATE '2024-03-10' - INTERVAL 1 DAY AS DATE)
  QUALIFY row_number() OVER (PARTITION BY client ORDER BY ingested_at DESC, id DESC NULLS LAST, counters DESC NULLS LAST) = 1
),
carried AS (
  SELECT c.client, c.ingested_at, DATE '2024-03-10' AS date, c.accounting_entries_review_pending, c.accounting_assets_pending, c.banking_reconcile_pending, c.banking_account_sync_error, c.banking_account_sync_pending, c.contact_contact_new, c.contact_pending_review, c.invoicing_expense_pending, c.invoicing_inbox_new, c.invoicing_invoice_pending, c.invoicing_scan_pending, c.invoicing_scan_accountant_consumed, c.invoicing_purchase_count
  FROM closing_yesterday c
  WHERE NOT EXISTS (SELECT 1 FROM wide w WHERE w.client = c.client AND w.date = DATE '2024-03-10')
),
report AS (
  SELECT client, ingested_at, date, accounting_entries_review_pending, accounting_assets_pending, banking_reconcile_pending, banking_account_sync_error, banking_account_sync_pending, contact_contact_new, contact_pending_review, invoicing_expense_pending, invoicing_inbox_new, invoicing_invoice_pending, invoicing_scan_pending, invoicing_scan_accountant_consumed, invoicing_purchase_count FROM opening
  UNION ALL
  SELECT client, ingested_at, date, accounting_entries_review_pending, accounting_assets_pending, banking_reconcile_pending, banking_account_sync_error, banking_account_sync_pending, contact_contact_new, contact_pending_review, invoicing_expense_pending, invoicing_inbox_new, invoicing_invoice_pending, invoicing_scan_pending, invoicing_scan_accountant_consumed, invoicing_purchase_count FROM carried
)
SELECT client, ingested_at, date, coalesce(accounting_entries_review_pending, 0) AS accounting_entries_review_pending, coalesce(accounting_assets_pending, 0) AS accounting_assets_pending, coalesce(banking_reconcile_pending, 0) AS banking_reconcile_pending, coalesce(banking_account_sync_error, 0) AS banking_account_sync_error, coalesce(banking_account_sync_pending, 0) AS banking_account_sync_pending, coalesce(contact_contact_new, 0) AS contact_contact_new, coalesce(contact_pending_review, 0) AS contact_pending_review, coalesce(invoicing_expense_pending, 0) AS invoicing_expense_pending, coalesce(invoicing_inbox_new, 0) AS invoicing_inbox_new, coalesce(invoicing_invoice_pending, 0) AS invoicing_invoice_pending, coalesce(invoicing_scan_pending, 0) AS invoicing_scan_pending, coalesce(invoicing_scan_accountant_consumed, 0) AS invoicing_scan_accountant_consumed, coalesce(invoicing_purchase_count, 0) AS invoicing_purchase_count FROM report
ORDER BY date, client
