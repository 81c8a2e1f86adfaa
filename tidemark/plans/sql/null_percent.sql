-- NULL share per snapshot, table and column, as hundredths of a percent formatted 'N.NN%'.
WITH ids AS (SELECT snapshot_id FROM customer_snapshots UNION SELECT snapshot_id FROM account_snapshots),
c0 AS (
  SELECT snapshot_id, count(*) AS n,
         count(*) - count(first_name) AS first_name, count(*) - count(last_name) AS last_name,
         count(*) - count(gender) AS gender, count(*) - count(state) AS state
  FROM customer_snapshots GROUP BY snapshot_id
),
c AS (SELECT ids.snapshot_id, coalesce(n, 0) AS n, first_name, last_name, gender, state
      FROM ids LEFT JOIN c0 ON c0.snapshot_id = ids.snapshot_id),
a0 AS (
  SELECT snapshot_id, count(*) AS n,
         count(*) - count(account_number) AS account_number, count(*) - count(type_of_account) AS type_of_account
  FROM account_snapshots GROUP BY snapshot_id
),
a AS (SELECT ids.snapshot_id, coalesce(n, 0) AS n, account_number, type_of_account
      FROM ids LEFT JOIN a0 ON a0.snapshot_id = ids.snapshot_id),
nulls AS (
  SELECT snapshot_id, 'customers' AS table_name, 'first_name' AS column_name, first_name AS k, n FROM c
  UNION ALL SELECT snapshot_id, 'customers', 'last_name', last_name, n FROM c
  UNION ALL SELECT snapshot_id, 'customers', 'gender', gender, n FROM c
  UNION ALL SELECT snapshot_id, 'customers', 'state', state, n FROM c
  UNION ALL SELECT snapshot_id, 'accounts', 'account_number', account_number, n FROM a
  UNION ALL SELECT snapshot_id, 'accounts', 'type_of_account', type_of_account, n FROM a
)
SELECT snapshot_id, table_name, column_name,
       CASE WHEN n > 0 THEN printf('%d.%02d%%', ((20000 * k + n) // (2 * n)) // 100, ((20000 * k + n) // (2 * n)) % 100) END AS null_pct
FROM nulls
