-- Account rows per snapshot, UTC creation year and raw type; blank rows excluded.
SELECT snapshot_id, CAST(year(timezone('UTC', created_at)) AS INTEGER) AS created_year, type_of_account, count(*) AS n_rows
FROM account_snapshots
WHERE NOT (customer_id IS NULL AND account_number IS NULL AND type_of_account IS NULL AND created_at IS NULL)
GROUP BY 1, 2, 3
