-- Account rows with missing numbers derived from customer id and (filled) type.
SELECT snapshot_id, customer_id,
       coalesce(account_number, CAST(customer_id AS VARCHAR) || coalesce(type_of_account, 'unknown')) AS account_number,
       coalesce(type_of_account, 'unknown') AS type_of_account, created_at
FROM account_snapshots
