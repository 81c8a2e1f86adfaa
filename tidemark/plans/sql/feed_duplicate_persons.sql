-- Person uuids occurring more than once across fetched pages.
WITH p AS (SELECT fetch_id, unnest(results).login.uuid AS uuid FROM person_feed)
SELECT uuid, count(*) AS occurrences, list_sort(list(DISTINCT fetch_id)) AS fetch_ids
FROM p WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
