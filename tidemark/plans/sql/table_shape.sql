-- Row and column counts of the raw tables.
SELECT 'customer_snapshots' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 6 AS n_columns FROM customer_snapshots
UNION ALL
SELECT 'account_snapshots', CAST(count(*) AS BIGINT), 5 FROM account_snapshots
