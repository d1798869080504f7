-- Every distinct snapshot row once.
SELECT DISTINCT * FROM partner_snapshots
