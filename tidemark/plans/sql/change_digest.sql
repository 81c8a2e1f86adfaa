-- Digest sentence per change batch and table.
WITH r AS (
  SELECT timezone('UTC', date_trunc('minute', timezone('UTC', approx_created_at))) AS window_start, event_name,
         coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown') AS table_name,
         row_number() OVER (PARTITION BY date_trunc('minute', timezone('UTC', approx_created_at))
                            ORDER BY approx_created_at, event_id) AS pos
  FROM change_records
),
c AS (
  SELECT window_start, CAST((pos - 1) // 100 + 1 AS INTEGER) AS chunk, table_name,
         count(*) FILTER (WHERE event_name = 'INSERT') AS inserts,
         count(*) FILTER (WHERE event_name = 'REMOVE') AS removes,
         count(*) FILTER (WHERE event_name = 'MODIFY') AS modifies
  FROM r GROUP BY 1, 2, 3
)
SELECT *, printf('Received %d new record(s), deleted %d record(s), and modified %d record(s) from %s table.',
                 inserts, removes, modifies, table_name) AS message
FROM c
