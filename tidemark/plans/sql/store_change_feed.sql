-- Keys whose store row differs before and after syncing snapshot 1, with both images.
WITH after AS (/*SYNCED_STORE*/),
b AS (SELECT account_number, created_at_year,
             {'customer_id': customer_id, 'gender': gender, 'state': state, 'account_number': account_number,
              'type_of_account': type_of_account, 'created_at': created_at, 'name': name,
              'created_at_year': created_at_year, 'deleted_at': deleted_at} AS img FROM account_store),
a AS (SELECT account_number, created_at_year,
             {'customer_id': customer_id, 'gender': gender, 'state': state, 'account_number': account_number,
              'type_of_account': type_of_account, 'created_at': created_at, 'name': name,
              'created_at_year': created_at_year, 'deleted_at': deleted_at} AS img FROM after)
SELECT CASE WHEN b.img IS NULL THEN 'INSERT' WHEN a.img IS NULL THEN 'REMOVE' ELSE 'MODIFY' END AS event_name,
       coalesce(b.account_number, a.account_number) AS account_number,
       coalesce(b.created_at_year, a.created_at_year) AS created_at_year,
       b.img AS old_image, a.img AS new_image
FROM b FULL OUTER JOIN a ON a.account_number = b.account_number AND a.created_at_year = b.created_at_year
WHERE b.img IS DISTINCT FROM a.img
