-- Ten customers with the most distinct account numbers in the latest snapshot.
WITH n AS (
  SELECT customer_id, count(DISTINCT account_number) AS n_accounts FROM account_snapshots
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM account_snapshots)
    AND customer_id IS NOT NULL AND account_number IS NOT NULL
  GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY n_accounts DESC, customer_id) AS INTEGER) AS rank, customer_id, n_accounts
FROM n ORDER BY n_accounts DESC, customer_id LIMIT 10
