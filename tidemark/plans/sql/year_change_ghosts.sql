-- Live rows of the replayed store whose account number is live under another year too.
WITH r AS (/*REPLAYED_STORE*/),
live AS (SELECT * FROM r WHERE deleted_at IS NULL)
SELECT * FROM live
WHERE account_number IN (SELECT account_number FROM live GROUP BY account_number HAVING count(DISTINCT created_at_year) > 1)
