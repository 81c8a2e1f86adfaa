-- Change records of the rows that are purged from the synced store: those deleted 90 days or more before the last snapshot.
WITH store AS (
/*REPLAYED_STORE*/
)
SELECT 'REMOVE' AS event_name, account_number, created_at_year,
       {'customer_id': customer_id, 'gender': gender, 'state': state, 'account_number': account_number,
        'type_of_account': type_of_account, 'created_at': created_at, 'name': name, 'created_at_year': created_at_year,
        'deleted_at': deleted_at} AS old_image,
       NULL AS new_image
FROM store
WHERE regexp_full_match(deleted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND date_diff('day', try_cast(deleted_at AS DATE), (SELECT max(as_of) FROM snapshot_manifests)) >= 90
