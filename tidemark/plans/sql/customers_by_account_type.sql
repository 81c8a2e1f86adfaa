-- Distinct customers per snapshot and raw account type, NULL type kept.
SELECT snapshot_id, type_of_account, count(DISTINCT customer_id) AS n_customers
FROM account_snapshots GROUP BY snapshot_id, type_of_account
