-- Account rows with every field present.
SELECT * FROM account_snapshots
WHERE customer_id IS NOT NULL AND account_number IS NOT NULL AND type_of_account IS NOT NULL AND created_at IS NOT NULL
