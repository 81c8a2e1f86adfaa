-- Per customer of the replayed store: live and deleted counts, live types, first and last year.
WITH r AS (/*REPLAYED_STORE*/)
SELECT customer_id,
       count(*) FILTER (WHERE deleted_at IS NULL) AS live_accounts,
       count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_accounts,
       coalesce(list_sort(list(DISTINCT type_of_account) FILTER (WHERE deleted_at IS NULL AND type_of_account IS NOT NULL)),
                []) AS live_types,
       min(created_at_year) AS first_year, max(created_at_year) AS last_year
FROM r GROUP BY customer_id
