-- Lines delivered two or more times identically within one snapshot, rendered as text.
SELECT 'customers' AS table_name, snapshot_id,
       concat_ws(',', coalesce(CAST(customer_id AS VARCHAR), ''), coalesce(first_name, ''), coalesce(last_name, ''),
                 coalesce(gender, ''), coalesce(state, '')) AS row_text,
       count(*) AS copies
FROM customer_snapshots GROUP BY snapshot_id, customer_id, first_name, last_name, gender, state HAVING count(*) >= 2
UNION ALL
SELECT 'accounts', snapshot_id,
       concat_ws(',', coalesce(CAST(customer_id AS VARCHAR), ''), coalesce(account_number, ''), coalesce(type_of_account, ''),
                 coalesce(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f'), '')),
       count(*)
FROM account_snapshots GROUP BY snapshot_id, customer_id, account_number, type_of_account, created_at HAVING count(*) >= 2
