-- Per key, changes between consecutive snapshots' staged rows (one kept row per key).
WITH staged AS (/*STAGED_ROWS*/),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, account_number, created_at_year
      ORDER BY created_at DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST,
               state DESC NULLS LAST, type_of_account DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1
),
img AS (
  SELECT snapshot_id, account_number, created_at_year,
         {'customer_id': customer_id, 'gender': gender, 'state': state, 'account_number': account_number,
          'type_of_account': type_of_account, 'created_at': created_at, 'name': name,
          'created_at_year': created_at_year, 'deleted_at': deleted_at} AS img FROM kept
),
ids AS (SELECT DISTINCT snapshot_id FROM staged),
targets AS (SELECT i.snapshot_id AS n FROM ids i WHERE EXISTS (SELECT 1 FROM ids j WHERE j.snapshot_id = i.snapshot_id - 1)),
b AS (SELECT snapshot_id + 1 AS n, account_number, created_at_year, img FROM img),
a AS (SELECT snapshot_id AS n, account_number, created_at_year, img FROM img),
j AS (
  SELECT coalesce(b.n, a.n) AS n,
         coalesce(b.account_number, a.account_number) AS account_number,
         coalesce(b.created_at_year, a.created_at_year) AS created_at_year,
         b.img AS old_image, a.img AS new_image
  FROM b FULL OUTER JOIN a
    ON a.n = b.n AND a.account_number = b.account_number AND a.created_at_year = b.created_at_year
)
SELECT CAST(n AS INTEGER) AS to_snapshot,
       CASE WHEN old_image IS NULL THEN 'INSERT' WHEN new_image IS NULL THEN 'REMOVE' ELSE 'MODIFY' END AS event_name,
       account_number, created_at_year, old_image, new_image
FROM j
WHERE n IN (SELECT n FROM targets) AND old_image IS DISTINCT FROM new_image
