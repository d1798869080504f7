-- Per requested run: stand-in rows for clients seen on as_of - 1 but not on as_of, in the run's zone.
WITH wide AS (
  SELECT z.zone, clientAccount.tradeName AS client, ingestion_ts AS ingested_at,
    CAST(timezone(z.zone, ingestion_ts) AS DATE) AS date, id, counters,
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
  FROM partner_snapshots, (SELECT DISTINCT coalesce(zone, 'UTC') AS zone FROM report_runs) z
  WHERE clientAccount.tradeName IS NOT NULL AND ingestion_ts IS NOT NULL
),
opening AS (
  SELECT * FROM wide
  QUALIFY row_number() OVER (PARTITION BY zone, client, date ORDER BY ingested_at ASC, id ASC NULLS FIRST, counters ASC NULLS FIRST) = 1
),
closing AS (
  SELECT * FROM wide
  QUALIFY row_number() OVER (PARTITION BY zone, client, date ORDER BY ingested_at DESC, id DESC NULLS LAST, counters DESC NULLS LAST) = 1
),
carried AS (
  SELECT c.zone, c.client, c.ingested_at, CAST(c.date + INTERVAL 1 DAY AS DATE) AS date, c.accounting_entries_review_pending, c.accounting_assets_pending, c.banking_reconcile_pending, c.banking_account_sync_error, c.banking_account_sync_pending, c.contact_contact_new, c.contact_pending_review, c.invoicing_expense_pending, c.invoicing_inbox_new, c.invoicing_invoice_pending, c.invoicing_scan_pending, c.invoicing_scan_accountant_consumed, c.invoicing_purchase_count
  FROM closing c
  WHERE NOT EXISTS (SELECT 1 FROM opening o WHERE o.zone = c.zone AND o.client = c.client AND o.date = CAST(c.date + INTERVAL 1 DAY AS DATE))
),
runs AS (SELECT run_id, as_of, coalesce(zone, 'UTC') AS zone, null_to_zero FROM report_runs)
SELECT r.run_id, x.client, x.ingested_at, x.date, CASE WHEN r.null_to_zero THEN coalesce(x.accounting_entries_review_pending, 0) ELSE x.accounting_entries_review_pending END AS accounting_entries_review_pending, CASE WHEN r.null_to_zero THEN coalesce(x.accounting_assets_pending, 0) ELSE x.accounting_assets_pending END AS accounting_assets_pending, CASE WHEN r.null_to_zero THEN coalesce(x.banking_reconcile_pending, 0) ELSE x.banking_reconcile_pending END AS banking_reconcile_pending, CASE WHEN r.null_to_zero THEN coalesce(x.banking_account_sync_error, 0) ELSE x.banking_account_sync_error END AS banking_account_sync_error, CASE WHEN r.null_to_zero THEN coalesce(x.banking_account_sync_pending, 0) ELSE x.banking_account_sync_pending END AS banking_account_sync_pending, CASE WHEN r.null_to_zero THEN coalesce(x.contact_contact_new, 0) ELSE x.contact_contact_new END AS contact_contact_new, CASE WHEN r.null_to_zero THEN coalesce(x.contact_pending_review, 0) ELSE x.contact_pending_review END AS contact_pending_review, CASE WHEN r.null_to_zero THEN coalesce(x.invoicing_expense_pending, 0) ELSE x.invoicing_expense_pending END AS invoicing_expense_pending, CASE WHEN r.null_to_zero THEN coalesce(x.invoicing_inbox_new, 0) ELSE x.invoicing_inbox_new END AS invoicing_inbox_new, CASE WHEN r.null_to_zero THEN coalesce(x.invoicing_invoice_pending, 0) ELSE x.invoicing_invoice_pending END AS invoicing_invoice_pending, CASE WHEN r.null_to_zero THEN coalesce(x.invoicing_scan_pending, 0) ELSE x.invoicing_scan_pending END AS invoicing_scan_pending, CASE WHEN r.null_to_zero THEN coalesce(x.invoicing_scan_accountant_consumed, 0) ELSE x.invoicing_scan_accountant_consumed END AS invoicing_scan_accountant_consumed, CASE WHEN r.null_to_zero THEN coalesce(x.invoicing_purchase_count, 0) ELSE x.invoicing_purchase_count END AS invoicing_purchase_count
FROM carried x JOIN runs r ON r.zone = x.zone AND r.as_of = x.date
