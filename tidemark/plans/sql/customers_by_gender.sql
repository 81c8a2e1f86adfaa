-- Distinct customers per snapshot and raw gender.
SELECT snapshot_id, gender, count(DISTINCT customer_id) AS n_customers
FROM customer_snapshots WHERE gender IS NOT NULL GROUP BY snapshot_id, gender
