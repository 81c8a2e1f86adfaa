-- Each customer's attributes from the latest snapshot that has a usable value for them.
WITH st(code, name) AS /*US_STATES*/,
c AS (
  SELECT r.snapshot_id, r.customer_id, r.first_name, r.last_name, r.gender, coalesce(bc.name, bn.name, 'unknown') AS state
  FROM customer_snapshots r
  LEFT JOIN st bc ON bc.code = r.state
  LEFT JOIN st bn ON lower(bn.name) = translate(r.state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHERE r.customer_id IS NOT NULL
),
long AS (
  SELECT customer_id, snapshot_id, unnest(['first_name', 'last_name', 'gender', 'state']) AS attribute,
         unnest([first_name, last_name, gender, state]) AS value
  FROM c
),
best AS (
  SELECT DISTINCT ON (customer_id, attribute) customer_id, attribute, value, snapshot_id
  FROM long
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, ' *')
    AND translate(value, 'UNKOW', 'unkow') != 'unknown'
  ORDER BY customer_id, attribute, snapshot_id DESC, value
),
listed AS (SELECT customer_id, max(snapshot_id) AS last_snapshot FROM c GROUP BY customer_id)
SELECT customer_id,
       coalesce(max(value) FILTER (attribute = 'first_name'), 'unknown') AS first_name,
       coalesce(max(value) FILTER (attribute = 'last_name'), 'unknown') AS last_name,
       coalesce(max(value) FILTER (attribute = 'gender'), 'unknown') AS gender,
       coalesce(max(value) FILTER (attribute = 'state'), 'unknown') AS state,
       last_snapshot,
       count(*) FILTER (snapshot_id < last_snapshot) AS n_recovered
FROM listed LEFT JOIN best USING (customer_id)
GROUP BY customer_id, last_snapshot
