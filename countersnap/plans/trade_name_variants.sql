-- Distinct trade names sharing a folded form (NFC, lower case, trimmed, single spaces).
WITH n AS (
  SELECT clientAccount.tradeName AS trade_name, count(*) AS snapshots,
    trim(regexp_replace(lower(nfc_normalize(clientAccount.tradeName)), '\s+', ' ', 'g')) AS folded
  FROM partner_snapshots WHERE clientAccount.tradeName IS NOT NULL GROUP BY 1
),
g AS (SELECT folded, CAST(count(*) AS INTEGER) AS variants FROM n GROUP BY folded HAVING count(*) >= 2)
SELECT n.trade_name, n.folded, g.variants, n.snapshots FROM n JOIN g USING (folded)
