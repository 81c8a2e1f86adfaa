-- Customers with one canonical state in each of two consecutive snapshots, and a different one.
WITH st(code, name) AS /*US_STATES*/,
c AS (
  SELECT x.snapshot_id, x.customer_id, coalesce(bc.name, bn.name, 'unknown') AS s
  FROM customer_snapshots x
  LEFT JOIN st bc ON bc.code = x.state
  LEFT JOIN st bn ON lower(bn.name) = translate(x.state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHERE x.customer_id IS NOT NULL
),
one AS (SELECT snapshot_id, customer_id, min(s) AS s FROM c GROUP BY 1, 2 HAVING count(DISTINCT s) = 1)
SELECT CAST(a.snapshot_id AS INTEGER) AS to_snapshot, b.s AS from_state, a.s AS to_state, count(*) AS n_customers
FROM one a JOIN one b ON b.customer_id = a.customer_id AND b.snapshot_id = a.snapshot_id - 1
WHERE a.s <> b.s
GROUP BY 1, 2, 3
