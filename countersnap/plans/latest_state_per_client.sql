-- Each account's valid snapshot with the largest instant, pivoted.
WITH v AS (
  SELECT
    clientAccount.id AS account_id,
    ingestion_ts AS ts,
    CAST(timezone('UTC', ingestion_ts) AS DATE) AS date,
    clientAccount.tradeName AS name,
    status,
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
  WHERE clientAccount.id IS NOT NULL AND ingestion_ts IS NOT NULL
)
SELECT account_id, name AS trade_name, status, ts AS ingested_at, accounting_entries_review_pending, accounting_assets_pending, banking_reconcile_pending, banking_account_sync_error, banking_account_sync_pending, contact_contact_new, contact_pending_review, invoicing_expense_pending, invoicing_inbox_new, invoicing_invoice_pending, invoicing_scan_pending, invoicing_scan_accountant_consumed, invoicing_purchase_count FROM v
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts DESC, name NULLS FIRST, status NULLS FIRST, accounting_entries_review_pending ASC NULLS FIRST, accounting_assets_pending ASC NULLS FIRST, banking_reconcile_pending ASC NULLS FIRST, banking_account_sync_error ASC NULLS FIRST, banking_account_sync_pending ASC NULLS FIRST, contact_contact_new ASC NULLS FIRST, contact_pending_review ASC NULLS FIRST, invoicing_expense_pending ASC NULLS FIRST, invoicing_inbox_new ASC NULLS FIRST, invoicing_invoice_pending ASC NULLS FIRST, invoicing_scan_pending ASC NULLS FIRST, invoicing_scan_accountant_consumed ASC NULLS FIRST, invoicing_purchase_count ASC NULLS FIRST) = 1
