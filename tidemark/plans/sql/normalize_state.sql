-- Raw state values with their canonical names and row counts.
WITH st(code, name) AS /*US_STATES*/,
raw AS (SELECT state AS raw_state, count(*) AS n_rows FROM customer_snapshots GROUP BY state)
SELECT r.raw_state, coalesce(bc.name, bn.name, 'unknown') AS state_name, r.n_rows
FROM raw r
LEFT JOIN st bc ON bc.code = r.raw_state
LEFT JOIN st bn ON lower(bn.name) = translate(r.raw_state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
