-- Customer rows with first and last name joined by a space, NULL parts skipped.
SELECT *, concat_ws(' ', first_name, last_name) AS name FROM customer_snapshots
