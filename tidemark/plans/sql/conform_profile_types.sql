-- Values longer than the declared text length, per table and column.
WITH v AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, 10 AS declared_length, CAST(customer_id AS VARCHAR) AS x FROM customer_snapshots
  UNION ALL SELECT 'customers', 'first_name', 30, first_name FROM customer_snapshots
  UNION ALL SELECT 'customers', 'last_name', 30, last_name FROM customer_snapshots
  UNION ALL SELECT 'customers', 'gender', 10, gender FROM customer_snapshots
  UNION ALL SELECT 'customers', 'state', 20, state FROM customer_snapshots
  UNION ALL SELECT 'accounts', 'customer_id', 10, CAST(customer_id AS VARCHAR) FROM account_snapshots
  UNION ALL SELECT 'accounts', 'account_number', 50, account_number FROM account_snapshots
  UNION ALL SELECT 'accounts', 'type_of_account', 10, type_of_account FROM account_snapshots
)
SELECT table_name, column_name, declared_length,
       count(x) AS n_values,
       count(*) FILTER (WHERE length(x) > declared_length) AS violations,
       CAST(max(length(x)) AS INTEGER) AS max_length
FROM v GROUP BY table_name, column_name, declared_length
