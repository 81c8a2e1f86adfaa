-- Snapshot 1 synced into the store: soft-delete missing live accounts, then upsert kept rows by key.
WITH staged AS (SELECT * FROM (/*STAGED_ROWS*/) x WHERE snapshot_id = 1),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_number, created_at_year
      ORDER BY created_at DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST,
               state DESC NULLS LAST, type_of_account DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1
),
present AS (SELECT DISTINCT account_number FROM (/*CLEANED_ROWS*/) c WHERE snapshot_id = 1),
as_of AS (SELECT strftime(arg_min(as_of, written_at), '%Y-%m-%d') AS d FROM snapshot_manifests WHERE snapshot_id = 1),
soft AS (
  SELECT s.customer_id, s.gender, s.state, s.account_number, s.type_of_account, s.created_at, s.name, s.created_at_year,
         CASE WHEN s.deleted_at IS NULL
               AND NOT EXISTS (SELECT 1 FROM present p WHERE p.account_number = s.account_number)
              THEN (SELECT d FROM as_of) ELSE s.deleted_at END AS deleted_at
  FROM account_store s
)
SELECT * FROM soft s
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.account_number = s.account_number AND k.created_at_year = s.created_at_year)
UNION ALL
SELECT customer_id, gender, state, account_number, type_of_account, created_at, name, created_at_year, NULL FROM kept
