-- Keys where the table rebuilt from change records differs from account_store.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY keys.account_number, keys.created_at_year
                               ORDER BY approx_created_at DESC, arrived_at DESC, event_id DESC) AS rn
  FROM change_records
  WHERE coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown') = 'customer_account'
    AND event_name IN ('INSERT', 'MODIFY', 'REMOVE')
),
a AS (SELECT new_image.account_number AS account_number, new_image.created_at_year AS created_at_year,
             {'customer_id': new_image.customer_id, 'gender': new_image.gender, 'state': new_image.state,
              'account_number': new_image.account_number, 'type_of_account': new_image.type_of_account,
              'created_at': new_image.created_at, 'name': new_image.name,
              'created_at_year': new_image.created_at_year, 'deleted_at': new_image.deleted_at} AS from_changes
      FROM r WHERE rn = 1 AND event_name <> 'REMOVE'),
b AS (SELECT account_number, created_at_year,
             {'customer_id': customer_id, 'gender': gender, 'state': state, 'account_number': account_number,
              'type_of_account': type_of_account, 'created_at': created_at, 'name': name,
              'created_at_year': created_at_year, 'deleted_at': deleted_at} AS in_store FROM account_store)
SELECT coalesce(a.account_number, b.account_number) AS account_number,
       coalesce(a.created_at_year, b.created_at_year) AS created_at_year,
       CASE WHEN b.in_store IS NULL THEN 'only_in_changes' WHEN a.from_changes IS NULL THEN 'only_in_store'
            ELSE 'different' END AS status,
       a.from_changes, b.in_store
FROM a FULL OUTER JOIN b ON a.account_number = b.account_number AND a.created_at_year = b.created_at_year
WHERE a.from_changes IS DISTINCT FROM b.in_store
