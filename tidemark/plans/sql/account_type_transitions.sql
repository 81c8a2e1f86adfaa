-- Accounts with one raw type in each of two consecutive snapshots, and a different one.
WITH one AS (
  SELECT snapshot_id, account_number, min(type_of_account) AS t
  FROM account_snapshots
  WHERE account_number IS NOT NULL AND type_of_account IS NOT NULL
  GROUP BY snapshot_id, account_number
  HAVING count(DISTINCT type_of_account) = 1
)
SELECT CAST(a.snapshot_id AS INTEGER) AS to_snapshot, b.t AS from_type, a.t AS to_type, count(*) AS n_accounts
FROM one a JOIN one b ON b.account_number = a.account_number AND b.snapshot_id = a.snapshot_id - 1
WHERE a.t <> b.t
GROUP BY 1, 2, 3
