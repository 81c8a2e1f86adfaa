-- Customer rows missing a name part, gender or state.
SELECT * FROM customer_snapshots
WHERE first_name IS NULL OR last_name IS NULL OR gender IS NULL OR state IS NULL
