-- Cleaned rows with a creation time, projected onto the store's nine typed columns.
SELECT snapshot_id, customer_id, gender, state, account_number, type_of_account,
       strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_at,
       name, CAST(created_at_year AS BIGINT) AS created_at_year, CAST(NULL AS VARCHAR) AS deleted_at
FROM (/*CLEANED_ROWS*/) cleaned
WHERE created_at IS NOT NULL
