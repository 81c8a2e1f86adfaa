-- Every profiling metric per snapshot as (snapshot_id, metric, value) text rows.
WITH st(code, name) AS /*US_STATES*/,
ids AS (SELECT snapshot_id FROM customer_snapshots UNION SELECT snapshot_id FROM account_snapshots),
c AS (
  SELECT snapshot_id, count(*) AS n,
         count(*) - count(first_name) AS first_name, count(*) - count(last_name) AS last_name,
         count(*) - count(gender) AS gender, count(*) - count(state) AS state,
         count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN (SELECT name FROM st WHERE code <> 'DC')) AS misspelled,
         count(customer_id) AS nonnull, count(DISTINCT customer_id) AS dist, count(DISTINCT state) AS states
  FROM customer_snapshots GROUP BY snapshot_id
),
a AS (
  SELECT snapshot_id, count(*) AS n,
         count(*) - count(account_number) AS account_number, count(*) - count(type_of_account) AS type_of_account,
         count(*) FILTER (WHERE type_of_account IS NOT NULL
                          AND type_of_account NOT IN ('checking', 'forex', 'retirement', 'saving', 'trading')) AS legacy,
         count(customer_id) AS nonnull, count(DISTINCT customer_id) AS dist
  FROM account_snapshots GROUP BY snapshot_id
),
dc AS (SELECT snapshot_id, sum(CASE WHEN k IS NOT NULL AND m > 1 THEN m ELSE 0 END) AS d
       FROM (SELECT snapshot_id, customer_id AS k, count(*) AS m FROM customer_snapshots GROUP BY ALL) GROUP BY 1),
da AS (SELECT snapshot_id, sum(CASE WHEN k IS NOT NULL AND m > 1 THEN m ELSE 0 END) AS d
       FROM (SELECT snapshot_id, account_number AS k, count(*) AS m FROM account_snapshots GROUP BY ALL) GROUP BY 1),
w AS (
  SELECT i.snapshot_id,
         coalesce(c.n, 0) AS cn, coalesce(a.n, 0) AS an,
         coalesce(c.first_name, 0) AS first_name, coalesce(c.last_name, 0) AS last_name,
         coalesce(c.gender, 0) AS gender, coalesce(c.state, 0) AS state,
         coalesce(a.account_number, 0) AS account_number, coalesce(a.type_of_account, 0) AS type_of_account,
         coalesce(c.misspelled, 0) AS misspelled, coalesce(a.legacy, 0) AS legacy,
         coalesce(c.nonnull, 0) AS c_nonnull, coalesce(c.dist, 0) AS c_dist,
         coalesce(a.nonnull, 0) AS a_nonnull, coalesce(a.dist, 0) AS a_dist, coalesce(c.states, 0) AS states,
         coalesce(dc.d, 0) AS dup_c, coalesce(da.d, 0) AS dup_a
  FROM ids i
  LEFT JOIN c ON c.snapshot_id = i.snapshot_id LEFT JOIN a ON a.snapshot_id = i.snapshot_id
  LEFT JOIN dc ON dc.snapshot_id = i.snapshot_id LEFT JOIN da ON da.snapshot_id = i.snapshot_id
),
pct AS (
  SELECT snapshot_id, 'null_pct_first_name' AS metric, first_name AS k, cn AS n FROM w
  UNION ALL SELECT snapshot_id, 'null_pct_last_name', last_name, cn FROM w
  UNION ALL SELECT snapshot_id, 'null_pct_gender', gender, cn FROM w
  UNION ALL SELECT snapshot_id, 'null_pct_state', state, cn FROM w
  UNION ALL SELECT snapshot_id, 'null_pct_account_number', account_number, an FROM w
  UNION ALL SELECT snapshot_id, 'null_pct_type_of_account', type_of_account, an FROM w
),
rate AS (
  SELECT snapshot_id, 'legacy_pct' AS metric, legacy AS k, cn AS n FROM w
  UNION ALL SELECT snapshot_id, 'misspelled_pct', misspelled, cn FROM w
)
SELECT snapshot_id, metric,
       CASE WHEN n > 0 THEN printf('%d.%02d%%', ((20000 * k + n) // (2 * n)) // 100, ((20000 * k + n) // (2 * n)) % 100) END AS value
FROM pct
UNION ALL
SELECT snapshot_id, metric, CASE WHEN n > 0 THEN printf('%d.00', (200 * k + n) // (2 * n)) END FROM rate
UNION ALL SELECT snapshot_id, 'dup_customer_rows', CAST(dup_c AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'dup_account_rows', CAST(dup_a AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'customer_rows', CAST(cn AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'customer_columns', '5' FROM w
UNION ALL SELECT snapshot_id, 'customers_nonnull', CAST(c_nonnull AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'customers_distinct', CAST(c_dist AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'accounts_nonnull', CAST(a_nonnull AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'accounts_distinct', CAST(a_dist AS VARCHAR) FROM w
UNION ALL SELECT snapshot_id, 'distinct_states', CAST(states AS VARCHAR) FROM w
