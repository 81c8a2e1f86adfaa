-- Account numbers listed under two or more customers in one snapshot.
SELECT snapshot_id, account_number, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM account_snapshots WHERE account_number IS NOT NULL AND customer_id IS NOT NULL
GROUP BY snapshot_id, account_number HAVING count(DISTINCT customer_id) >= 2
