-- Intervals of unchanged opening value per account and source over observed UTC days.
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
firsts AS (SELECT account_id, date, min(ts) AS ts FROM v GROUP BY account_id, date),
opening AS (
  SELECT v.account_id, v.date, v.ts AS ingested_at, min(v.name) AS name,
    max(v.accounting_entries_review_pending) AS accounting_entries_review_pending, max(v.accounting_assets_pending) AS accounting_assets_pending, max(v.banking_reconcile_pending) AS banking_reconcile_pending, max(v.banking_account_sync_error) AS banking_account_sync_error, max(v.banking_account_sync_pending) AS banking_account_sync_pending, max(v.contact_contact_new) AS contact_contact_new, max(v.contact_pending_review) AS contact_pending_review, max(v.invoicing_expense_pending) AS invoicing_expense_pending, max(v.invoicing_inbox_new) AS invoicing_inbox_new, max(v.invoicing_invoice_pending) AS invoicing_invoice_pending, max(v.invoicing_scan_pending) AS invoicing_scan_pending, max(v.invoicing_scan_accountant_consumed) AS invoicing_scan_accountant_consumed, max(v.invoicing_purchase_count) AS invoicing_purchase_count
  FROM v JOIN firsts USING (account_id, date, ts)
  GROUP BY v.account_id, v.date, v.ts
),
long AS (SELECT account_id, date, unnest(['accounting_entries_review_pending', 'accounting_assets_pending', 'banking_reconcile_pending', 'banking_account_sync_error', 'banking_account_sync_pending', 'contact_contact_new', 'contact_pending_review', 'invoicing_expense_pending', 'invoicing_inbox_new', 'invoicing_invoice_pending', 'invoicing_scan_pending', 'invoicing_scan_accountant_consumed', 'invoicing_purchase_count']) AS source, unnest([accounting_entries_review_pending, accounting_assets_pending, banking_reconcile_pending, banking_account_sync_error, banking_account_sync_pending, contact_contact_new, contact_pending_review, invoicing_expense_pending, invoicing_inbox_new, invoicing_invoice_pending, invoicing_scan_pending, invoicing_scan_accountant_consumed, invoicing_purchase_count]) AS value FROM opening),
c AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NOT DISTINCT FROM value AND lag(date) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
  FROM long WINDOW w AS (PARTITION BY account_id, source ORDER BY date)
),
k AS (SELECT *, sum(chg) OVER (PARTITION BY account_id, source ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp FROM c)
SELECT account_id, source, min(date) AS valid_from, max(date) AS valid_to, CAST(count(*) AS INTEGER) AS days, any_value(value) AS value
FROM k GROUP BY account_id, source, grp
