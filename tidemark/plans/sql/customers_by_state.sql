-- Distinct customers per snapshot and raw state.
SELECT snapshot_id, state, count(DISTINCT customer_id) AS n_customers
FROM customer_snapshots WHERE state IS NOT NULL GROUP BY snapshot_id, state
