-- Live accounts of the replayed store by state and type, with state subtotals and a total.
WITH r AS (/*REPLAYED_STORE*/)
SELECT CASE grouping(state, type_of_account) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, type_of_account, count(*) AS n_accounts, count(DISTINCT customer_id) AS n_customers
FROM r WHERE deleted_at IS NULL
GROUP BY ROLLUP (state, type_of_account)
