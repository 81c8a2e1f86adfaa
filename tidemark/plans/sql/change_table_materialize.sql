-- Current customer_account rows rebuilt from the last change record per key.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY keys.account_number, keys.created_at_year
                               ORDER BY approx_created_at DESC, arrived_at DESC, event_id DESC) AS rn
  FROM change_records
  WHERE coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown') = 'customer_account'
    AND event_name IN ('INSERT', 'MODIFY', 'REMOVE')
)
SELECT new_image.customer_id, new_image.gender, new_image.state, new_image.account_number, new_image.type_of_account,
       new_image.created_at, new_image.name, new_image.created_at_year, new_image.deleted_at
FROM r WHERE rn = 1 AND event_name <> 'REMOVE'
