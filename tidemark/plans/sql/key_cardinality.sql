-- Non-NULL and distinct customer ids per snapshot and file.
SELECT snapshot_id, 'customers' AS table_name, count(customer_id) AS nonnull_ids, count(DISTINCT customer_id) AS distinct_ids
FROM customer_snapshots GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'accounts', count(customer_id), count(DISTINCT customer_id)
FROM account_snapshots GROUP BY snapshot_id
