-- Each account's pooled counters at the largest instant of every UTC month.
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
),
m AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM v),
lasts AS (SELECT account_id, month, max(ts) AS ts FROM m GROUP BY ALL)
SELECT m.account_id, m.month, m.ts AS ingested_at, max(m.accounting_entries_review_pending) AS accounting_entries_review_pending, max(m.accounting_assets_pending) AS accounting_assets_pending, max(m.banking_reconcile_pending) AS banking_reconcile_pending, max(m.banking_account_sync_error) AS banking_account_sync_error, max(m.banking_account_sync_pending) AS banking_account_sync_pending, max(m.contact_contact_new) AS contact_contact_new, max(m.contact_pending_review) AS contact_pending_review, max(m.invoicing_expense_pending) AS invoicing_expense_pending, max(m.invoicing_inbox_new) AS invoicing_inbox_new, max(m.invoicing_invoice_pending) AS invoicing_invoice_pending, max(m.invoicing_scan_pending) AS invoicing_scan_pending, max(m.invoicing_scan_accountant_consumed) AS invoicing_scan_accountant_consumed, max(m.invoicing_purchase_count) AS invoicing_purchase_count
FROM m JOIN lasts USING (account_id, month, ts) GROUP BY m.account_id, m.month, m.ts
