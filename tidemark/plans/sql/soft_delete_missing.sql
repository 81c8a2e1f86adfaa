-- Every store row; live rows missing from snapshot 1 stamped with its manifest date.
WITH present AS (SELECT DISTINCT account_number FROM (/*CLEANED_ROWS*/) c WHERE snapshot_id = 1),
as_of AS (SELECT strftime(arg_min(as_of, written_at), '%Y-%m-%d') AS d FROM snapshot_manifests WHERE snapshot_id = 1)
SELECT s.customer_id, s.gender, s.state, s.account_number, s.type_of_account, s.created_at, s.name, s.created_at_year,
       CASE WHEN s.deleted_at IS NULL
             AND NOT EXISTS (SELECT 1 FROM present p WHERE p.account_number = s.account_number)
            THEN (SELECT d FROM as_of) ELSE s.deleted_at END AS deleted_at
FROM account_store s
