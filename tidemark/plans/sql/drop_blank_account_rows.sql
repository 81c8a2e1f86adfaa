-- Account rows except all-NULL lines.
SELECT * FROM account_snapshots
WHERE NOT (customer_id IS NULL AND account_number IS NULL AND type_of_account IS NULL AND created_at IS NULL)
