-- Daily series per account through 2024-04-07: openings on observed days, last closing otherwise.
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
lasts AS (SELECT account_id, date, max(ts) AS ts FROM v GROUP BY account_id, date),
closing AS (
  SELECT v.account_id, v.date, v.ts AS ingested_at, max(v.accounting_entries_review_pending) AS accounting_entries_review_pending, max(v.accounting_assets_pending) AS accounting_assets_pending, max(v.banking_reconcile_pending) AS banking_reconcile_pending, max(v.banking_account_sync_error) AS banking_account_sync_error, max(v.banking_account_sync_pending) AS banking_account_sync_pending, max(v.contact_contact_new) AS contact_contact_new, max(v.contact_pending_review) AS contact_pending_review, max(v.invoicing_expense_pending) AS invoicing_expense_pending, max(v.invoicing_inbox_new) AS invoicing_inbox_new, max(v.invoicing_invoice_pending) AS invoicing_invoice_pending, max(v.invoicing_scan_pending) AS invoicing_scan_pending, max(v.invoicing_scan_accountant_consumed) AS invoicing_scan_accountant_consumed, max(v.invoicing_purchase_count) AS invoicing_purchase_count
  FROM v JOIN lasts USING (account_id, date, ts) GROUP BY v.account_id, v.date, v.ts
),
starts AS (SELECT account_id, min(date) AS d0 FROM v GROUP BY account_id HAVING min(date) <= DATE '2024-04-07'),
cal AS (SELECT account_id, CAST(unnest(generate_series(d0, DATE '2024-04-07', INTERVAL 1 DAY)) AS DATE) AS date FROM starts),
src AS (
  SELECT c.account_id, c.date, (SELECT max(o.date) FROM opening o WHERE o.account_id = c.account_id AND o.date <= c.date) AS source_date
  FROM cal c
)
SELECT s.account_id, s.date, s.source_date,
  CASE WHEN s.source_date = s.date THEN o.ingested_at ELSE cl.ingested_at END AS ingested_at,
  CASE WHEN s.source_date = s.date THEN o.accounting_entries_review_pending ELSE cl.accounting_entries_review_pending END AS accounting_entries_review_pending, CASE WHEN s.source_date = s.date THEN o.accounting_assets_pending ELSE cl.accounting_assets_pending END AS accounting_assets_pending, CASE WHEN s.source_date = s.date THEN o.banking_reconcile_pending ELSE cl.banking_reconcile_pending END AS banking_reconcile_pending, CASE WHEN s.source_date = s.date THEN o.banking_account_sync_error ELSE cl.banking_account_sync_error END AS banking_account_sync_error, CASE WHEN s.source_date = s.date THEN o.banking_account_sync_pending ELSE cl.banking_account_sync_pending END AS banking_account_sync_pending, CASE WHEN s.source_date = s.date THEN o.contact_contact_new ELSE cl.contact_contact_new END AS contact_contact_new, CASE WHEN s.source_date = s.date THEN o.contact_pending_review ELSE cl.contact_pending_review END AS contact_pending_review, CASE WHEN s.source_date = s.date THEN o.invoicing_expense_pending ELSE cl.invoicing_expense_pending END AS invoicing_expense_pending, CASE WHEN s.source_date = s.date THEN o.invoicing_inbox_new ELSE cl.invoicing_inbox_new END AS invoicing_inbox_new, CASE WHEN s.source_date = s.date THEN o.invoicing_invoice_pending ELSE cl.invoicing_invoice_pending END AS invoicing_invoice_pending, CASE WHEN s.source_date = s.date THEN o.invoicing_scan_pending ELSE cl.invoicing_scan_pending END AS invoicing_scan_pending, CASE WHEN s.source_date = s.date THEN o.invoicing_scan_accountant_consumed ELSE cl.invoicing_scan_accountant_consumed END AS invoicing_scan_accountant_consumed, CASE WHEN s.source_date = s.date THEN o.invoicing_purchase_count ELSE cl.invoicing_purchase_count END AS invoicing_purchase_count
FROM src s
JOIN opening o ON o.account_id = s.account_id AND o.date = s.source_date
JOIN closing cl ON cl.account_id = s.account_id AND cl.date = s.source_date
