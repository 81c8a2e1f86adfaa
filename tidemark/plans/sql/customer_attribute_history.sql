-- Runs of consecutive snapshots in which each distinct customer tuple occurs.
WITH p AS (SELECT DISTINCT customer_id, first_name, last_name, gender, state, snapshot_id
           FROM customer_snapshots WHERE customer_id IS NOT NULL),
r AS (SELECT *, snapshot_id - row_number() OVER (PARTITION BY customer_id, first_name, last_name, gender, state
                                                ORDER BY snapshot_id) AS run FROM p)
SELECT customer_id, first_name, last_name, gender, state, min(snapshot_id) AS from_snapshot, max(snapshot_id) AS to_snapshot
FROM r GROUP BY customer_id, first_name, last_name, gender, state, run
