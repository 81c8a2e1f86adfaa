-- The store after syncing snapshots 1, 2 and 3 in order into account_store.
WITH cleaned AS (/*CLEANED_ROWS*/),
staged AS (/*STAGED_ROWS*/),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, account_number, created_at_year
      ORDER BY created_at DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST,
               state DESC NULLS LAST, type_of_account DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1
),
present AS (SELECT DISTINCT snapshot_id, account_number FROM cleaned WHERE account_number IS NOT NULL),
as_of AS (SELECT snapshot_id, strftime(arg_min(as_of, written_at), '%Y-%m-%d') AS d FROM snapshot_manifests GROUP BY snapshot_id),
s0 AS (SELECT * FROM account_store),
s1_soft AS (
  SELECT p.customer_id, p.gender, p.state, p.account_number, p.type_of_account, p.created_at, p.name, p.created_at_year,
         CASE WHEN p.deleted_at IS NULL
               AND NOT EXISTS (SELECT 1 FROM present x WHERE x.snapshot_id = 1 AND x.account_number = p.account_number)
              THEN (SELECT d FROM as_of WHERE snapshot_id = 1) ELSE p.deleted_at END AS deleted_at
  FROM s0 p
),
s1 AS (
  SELECT * FROM s1_soft s
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.snapshot_id = 1 AND k.account_number = s.account_number
                    AND k.created_at_year = s.created_at_year)
  UNION ALL
  SELECT customer_id, gender, state, account_number, type_of_account, created_at, name, created_at_year, CAST(NULL AS VARCHAR) FROM kept WHERE snapshot_id = 1
),
s2_soft AS (
  SELECT p.customer_id, p.gender, p.state, p.account_number, p.type_of_account, p.created_at, p.name, p.created_at_year,
         CASE WHEN p.deleted_at IS NULL
               AND NOT EXISTS (SELECT 1 FROM present x WHERE x.snapshot_id = 2 AND x.account_number = p.account_number)
              THEN (SELECT d FROM as_of WHERE snapshot_id = 2) ELSE p.deleted_at END AS deleted_at
  FROM s1 p
),
s2 AS (
  SELECT * FROM s2_soft s
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.snapshot_id = 2 AND k.account_number = s.account_number
                    AND k.created_at_year = s.created_at_year)
  UNION ALL
  SELECT customer_id, gender, state, account_number, type_of_account, created_at, name, created_at_year, CAST(NULL AS VARCHAR) FROM kept WHERE snapshot_id = 2
),
s3_soft AS (
  SELECT p.customer_id, p.gender, p.state, p.account_number, p.type_of_account, p.created_at, p.name, p.created_at_year,
         CASE WHEN p.deleted_at IS NULL
               AND NOT EXISTS (SELECT 1 FROM present x WHERE x.snapshot_id = 3 AND x.account_number = p.account_number)
              THEN (SELECT d FROM as_of WHERE snapshot_id = 3) ELSE p.deleted_at END AS deleted_at
  FROM s2 p
),
s3 AS (
  SELECT * FROM s3_soft s
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.snapshot_id = 3 AND k.account_number = s.account_number
                    AND k.created_at_year = s.created_at_year)
  UNION ALL
  SELECT customer_id, gender, state, account_number, type_of_account, created_at, name, created_at_year, CAST(NULL AS VARCHAR) FROM kept WHERE snapshot_id = 3
)
SELECT * FROM s3
