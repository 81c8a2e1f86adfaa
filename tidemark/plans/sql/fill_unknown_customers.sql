-- Customer rows with missing text attributes set to 'unknown'.
SELECT snapshot_id, customer_id,
       coalesce(first_name, 'unknown') AS first_name, coalesce(last_name, 'unknown') AS last_name,
       coalesce(gender, 'unknown') AS gender, coalesce(state, 'unknown') AS state
FROM customer_snapshots
