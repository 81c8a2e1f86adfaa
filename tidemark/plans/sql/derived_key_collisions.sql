-- Store keys written by two or more staged rows of one snapshot.
WITH staged AS (/*STAGED_ROWS*/)
SELECT snapshot_id, account_number, created_at_year,
       count(*) AS n_rows,
       count(DISTINCT {'customer_id': customer_id, 'gender': gender, 'state': state, 'account_number': account_number,
                       'type_of_account': type_of_account, 'created_at': created_at, 'name': name,
                       'created_at_year': created_at_year, 'deleted_at': deleted_at}) AS n_distinct,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM staged
GROUP BY snapshot_id, account_number, created_at_year
HAVING count(*) >= 2
