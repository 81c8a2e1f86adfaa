-- Customer rows whose state is not exactly one of the 50 names, 100 * round(n / c, 2) half-up.
WITH st(code, name) AS /*US_STATES*/,
c AS (
  SELECT snapshot_id,
         count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN (SELECT name FROM st WHERE code <> 'DC')) AS n,
         count(*) AS c
  FROM customer_snapshots GROUP BY snapshot_id
)
SELECT snapshot_id, CAST(n AS BIGINT) AS n_misspelled, CAST(c AS BIGINT) AS customer_rows,
       CASE WHEN c > 0 THEN CAST((200 * n + c) // (2 * c) AS DECIMAL(10, 2)) END AS misspelled_pct
FROM c
