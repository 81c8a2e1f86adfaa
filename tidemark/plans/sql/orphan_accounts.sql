-- Account rows whose owner is absent from the same snapshot's customers.
SELECT a.* FROM account_snapshots a
WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_snapshots c
                  WHERE c.snapshot_id = a.snapshot_id AND c.customer_id = a.customer_id)
