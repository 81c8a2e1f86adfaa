-- Account rows with type 'legacy' renamed to 'checking'.
SELECT snapshot_id, customer_id, account_number,
       CASE WHEN type_of_account = 'legacy' THEN 'checking' ELSE type_of_account END AS type_of_account,
       created_at
FROM account_snapshots
