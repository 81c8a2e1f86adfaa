-- Insert, remove and modify counts per UTC day and table, with the digest sentence.
WITH c AS (
  SELECT CAST(timezone('UTC', approx_created_at) AS DATE) AS day,
         coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown') AS table_name,
         count(*) FILTER (WHERE event_name = 'INSERT') AS inserts,
         count(*) FILTER (WHERE event_name = 'REMOVE') AS removes,
         count(*) FILTER (WHERE event_name = 'MODIFY') AS modifies
  FROM change_records GROUP BY 1, 2
)
SELECT *, printf('Received %d new record(s), deleted %d record(s), and modified %d record(s) from %s table.',
                 inserts, removes, modifies, table_name) AS message
FROM c
