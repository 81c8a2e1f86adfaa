-- Share of accounts still open at each age, per account type; open accounts are observed until the last snapshot.
WITH store AS (
/*REPLAYED_STORE*/
),
dated AS (
  SELECT type_of_account, deleted_at IS NOT NULL AS closed, try_cast(substr(created_at, 1, 10) AS DATE) AS opened,
         CASE WHEN deleted_at IS NULL THEN (SELECT max(as_of) FROM snapshot_manifests) ELSE try_cast(deleted_at AS DATE) END AS ended
  FROM store
),
aged AS (
  SELECT type_of_account, closed, date_diff('day', opened, ended) // 365 AS age FROM dated WHERE ended >= opened
),
ages AS (SELECT type_of_account, unnest(range(max(age) + 1)) AS age_years FROM aged GROUP BY 1),
counted AS (
  SELECT s.type_of_account, s.age_years, count(*) FILTER (WHERE a.age >= s.age_years) AS at_risk,
         count(*) FILTER (WHERE a.age = s.age_years AND a.closed) AS closed
  FROM ages s JOIN aged a ON a.type_of_account IS NOT DISTINCT FROM s.type_of_account
  GROUP BY ALL
)
SELECT type_of_account, CAST(age_years AS INTEGER) AS age_years, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY type_of_account ORDER BY age_years) AS survival
FROM counted
