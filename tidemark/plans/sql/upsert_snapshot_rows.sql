-- Store rows replaced or added by snapshot 1's staged rows, one kept row per key.
WITH staged AS (SELECT * FROM (/*STAGED_ROWS*/) x WHERE snapshot_id = 1),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_number, created_at_year
      ORDER BY created_at DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST,
               state DESC NULLS LAST, type_of_account DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1
)
SELECT s.* FROM account_store s
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.account_number = s.account_number AND k.created_at_year = s.created_at_year)
UNION ALL
SELECT customer_id, gender, state, account_number, type_of_account, created_at, name, created_at_year, NULL FROM kept
