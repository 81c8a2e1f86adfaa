-- Raw customers joined with raw accounts on snapshot and customer id.
SELECT c.snapshot_id, c.customer_id, c.first_name, c.last_name, c.gender, c.state,
       a.account_number, a.type_of_account, a.created_at
FROM customer_snapshots c
JOIN account_snapshots a ON c.snapshot_id = a.snapshot_id AND c.customer_id = a.customer_id
