-- Quarantined account rows with the first reason that applies.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, customer_id, account_number, type_of_account, created_at) AS copy
  FROM account_snapshots
),
r AS (
  SELECT snapshot_id, customer_id, account_number, type_of_account, created_at,
    CASE
      WHEN customer_id IS NULL AND account_number IS NULL AND type_of_account IS NULL AND created_at IS NULL THEN 'blank'
      WHEN copy > 1 THEN 'duplicate'
      WHEN customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshots c
                                             WHERE c.snapshot_id = n.snapshot_id AND c.customer_id = n.customer_id) THEN 'no_customer'
      WHEN created_at IS NULL THEN 'no_created_at'
      WHEN type_of_account IS NULL THEN 'no_type'
      WHEN type_of_account NOT IN ('saving', 'checking', 'trading', 'forex', 'retirement', 'legacy') THEN 'bad_type'
      WHEN type_of_account = 'legacy' AND account_number IS NULL THEN 'legacy_without_number'
    END AS reason
  FROM n
)
SELECT * FROM r WHERE reason IS NOT NULL
