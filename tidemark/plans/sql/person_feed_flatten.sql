-- One row per listed person of every fetched page, with its position.
SELECT fetch_id, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position,
       unnest(results).login.uuid AS uuid, unnest(results).name.first AS first_name,
       unnest(results).name.last AS last_name, unnest(results).gender AS gender,
       unnest(results).location.state AS state, unnest(results).registered.date AS registered_date
FROM person_feed
