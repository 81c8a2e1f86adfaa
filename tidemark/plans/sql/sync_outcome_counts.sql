-- Per snapshot synced in order: staged, rejected, collisions and merge outcomes.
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
SELECT CAST(snapshot_id AS INTEGER) AS snapshot_id, * EXCLUDE (snapshot_id) FROM (
SELECT 1 AS snapshot_id,
  (SELECT count(*) FROM staged WHERE snapshot_id = 1) AS staged,
  (SELECT count(*) FROM cleaned WHERE snapshot_id = 1 AND created_at IS NULL) AS rejected,
  (SELECT count(*) FROM staged WHERE snapshot_id = 1) - (SELECT count(*) FROM kept WHERE snapshot_id = 1) AS collisions_dropped,
  (SELECT count(*) FROM kept k WHERE k.snapshot_id = 1 AND NOT EXISTS
     (SELECT 1 FROM s0 s WHERE s.account_number = k.account_number AND s.created_at_year = k.created_at_year)) AS inserted,
  (SELECT count(*) FROM kept k JOIN s0 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     JOIN s1 t ON t.account_number = k.account_number AND t.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 1 AND s.deleted_at IS NULL
       AND ({'a': s.customer_id, 'b': s.gender, 'c': s.state, 'd': s.type_of_account, 'e': s.created_at, 'f': s.name, 'g': s.deleted_at}
            IS DISTINCT FROM {'a': t.customer_id, 'b': t.gender, 'c': t.state, 'd': t.type_of_account, 'e': t.created_at, 'f': t.name, 'g': t.deleted_at})) AS updated,
  (SELECT count(*) FROM kept k JOIN s0 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     JOIN s1 t ON t.account_number = k.account_number AND t.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 1 AND s.deleted_at IS NULL
       AND NOT ({'a': s.customer_id, 'b': s.gender, 'c': s.state, 'd': s.type_of_account, 'e': s.created_at, 'f': s.name, 'g': s.deleted_at}
            IS DISTINCT FROM {'a': t.customer_id, 'b': t.gender, 'c': t.state, 'd': t.type_of_account, 'e': t.created_at, 'f': t.name, 'g': t.deleted_at})) AS unchanged,
  (SELECT count(*) FROM kept k JOIN s0 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 1 AND s.deleted_at IS NOT NULL) AS revived,
  (SELECT count(*) FROM s0 s JOIN s1 t ON t.account_number = s.account_number AND t.created_at_year = s.created_at_year
     WHERE s.deleted_at IS NULL AND t.deleted_at IS NOT NULL) AS soft_deleted,
  (SELECT count(*) FROM s1) AS store_rows
UNION ALL
SELECT 2 AS snapshot_id,
  (SELECT count(*) FROM staged WHERE snapshot_id = 2) AS staged,
  (SELECT count(*) FROM cleaned WHERE snapshot_id = 2 AND created_at IS NULL) AS rejected,
  (SELECT count(*) FROM staged WHERE snapshot_id = 2) - (SELECT count(*) FROM kept WHERE snapshot_id = 2) AS collisions_dropped,
  (SELECT count(*) FROM kept k WHERE k.snapshot_id = 2 AND NOT EXISTS
     (SELECT 1 FROM s1 s WHERE s.account_number = k.account_number AND s.created_at_year = k.created_at_year)) AS inserted,
  (SELECT count(*) FROM kept k JOIN s1 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     JOIN s2 t ON t.account_number = k.account_number AND t.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 2 AND s.deleted_at IS NULL
       AND ({'a': s.customer_id, 'b': s.gender, 'c': s.state, 'd': s.type_of_account, 'e': s.created_at, 'f': s.name, 'g': s.deleted_at}
            IS DISTINCT FROM {'a': t.customer_id, 'b': t.gender, 'c': t.state, 'd': t.type_of_account, 'e': t.created_at, 'f': t.name, 'g': t.deleted_at})) AS updated,
  (SELECT count(*) FROM kept k JOIN s1 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     JOIN s2 t ON t.account_number = k.account_number AND t.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 2 AND s.deleted_at IS NULL
       AND NOT ({'a': s.customer_id, 'b': s.gender, 'c': s.state, 'd': s.type_of_account, 'e': s.created_at, 'f': s.name, 'g': s.deleted_at}
            IS DISTINCT FROM {'a': t.customer_id, 'b': t.gender, 'c': t.state, 'd': t.type_of_account, 'e': t.created_at, 'f': t.name, 'g': t.deleted_at})) AS unchanged,
  (SELECT count(*) FROM kept k JOIN s1 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 2 AND s.deleted_at IS NOT NULL) AS revived,
  (SELECT count(*) FROM s1 s JOIN s2 t ON t.account_number = s.account_number AND t.created_at_year = s.created_at_year
     WHERE s.deleted_at IS NULL AND t.deleted_at IS NOT NULL) AS soft_deleted,
  (SELECT count(*) FROM s2) AS store_rows
UNION ALL
SELECT 3 AS snapshot_id,
  (SELECT count(*) FROM staged WHERE snapshot_id = 3) AS staged,
  (SELECT count(*) FROM cleaned WHERE snapshot_id = 3 AND created_at IS NULL) AS rejected,
  (SELECT count(*) FROM staged WHERE snapshot_id = 3) - (SELECT count(*) FROM kept WHERE snapshot_id = 3) AS collisions_dropped,
  (SELECT count(*) FROM kept k WHERE k.snapshot_id = 3 AND NOT EXISTS
     (SELECT 1 FROM s2 s WHERE s.account_number = k.account_number AND s.created_at_year = k.created_at_year)) AS inserted,
  (SELECT count(*) FROM kept k JOIN s2 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     JOIN s3 t ON t.account_number = k.account_number AND t.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 3 AND s.deleted_at IS NULL
       AND ({'a': s.customer_id, 'b': s.gender, 'c': s.state, 'd': s.type_of_account, 'e': s.created_at, 'f': s.name, 'g': s.deleted_at}
            IS DISTINCT FROM {'a': t.customer_id, 'b': t.gender, 'c': t.state, 'd': t.type_of_account, 'e': t.created_at, 'f': t.name, 'g': t.deleted_at})) AS updated,
  (SELECT count(*) FROM kept k JOIN s2 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     JOIN s3 t ON t.account_number = k.account_number AND t.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 3 AND s.deleted_at IS NULL
       AND NOT ({'a': s.customer_id, 'b': s.gender, 'c': s.state, 'd': s.type_of_account, 'e': s.created_at, 'f': s.name, 'g': s.deleted_at}
            IS DISTINCT FROM {'a': t.customer_id, 'b': t.gender, 'c': t.state, 'd': t.type_of_account, 'e': t.created_at, 'f': t.name, 'g': t.deleted_at})) AS unchanged,
  (SELECT count(*) FROM kept k JOIN s2 s ON s.account_number = k.account_number AND s.created_at_year = k.created_at_year
     WHERE k.snapshot_id = 3 AND s.deleted_at IS NOT NULL) AS revived,
  (SELECT count(*) FROM s2 s JOIN s3 t ON t.account_number = s.account_number AND t.created_at_year = s.created_at_year
     WHERE s.deleted_at IS NULL AND t.deleted_at IS NOT NULL) AS soft_deleted,
  (SELECT count(*) FROM s3) AS store_rows
)
