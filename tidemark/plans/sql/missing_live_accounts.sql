-- Live store rows whose account number is absent from snapshot 1's cleaned rows.
SELECT s.* FROM account_store s
WHERE s.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM (/*CLEANED_ROWS*/) c WHERE c.snapshot_id = 1 AND c.account_number = s.account_number)
