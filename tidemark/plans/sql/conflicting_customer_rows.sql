-- Customers delivered with two or more distinct rows in one snapshot.
SELECT snapshot_id, customer_id, count(*) AS n_rows,
       count(DISTINCT {'f': first_name, 'l': last_name, 'g': gender, 's': state}) AS n_versions
FROM customer_snapshots WHERE customer_id IS NOT NULL
GROUP BY snapshot_id, customer_id
HAVING count(DISTINCT {'f': first_name, 'l': last_name, 'g': gender, 's': state}) >= 2
