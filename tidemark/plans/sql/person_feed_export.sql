-- Feed persons as customer rows with an account type drawn from md5('feed:' || id).
WITH p AS (SELECT unnest(results) AS r FROM person_feed)
SELECT r.login.uuid AS customer_id, r.name.first AS first_name, r.name.last AS last_name, r.gender AS gender,
       r.location.state AS state,
       CASE WHEN r.login.uuid IS NOT NULL THEN
         ['saving', 'checking', 'trading', 'forex', 'retirement'][
           CAST(CAST('0x' || substr(md5('feed:' || r.login.uuid), 1, 8) AS UBIGINT) % 5 AS INTEGER) + 1]
       END AS type_of_account,
       r.registered.date AS created_at
FROM p
