-- INSERT, REMOVE and MODIFY counts per change batch (minute, chunk of 100).
WITH r AS (
  SELECT timezone('UTC', date_trunc('minute', timezone('UTC', approx_created_at))) AS window_start, event_name,
         row_number() OVER (PARTITION BY date_trunc('minute', timezone('UTC', approx_created_at))
                            ORDER BY approx_created_at, event_id) AS pos
  FROM change_records
)
SELECT window_start, CAST((pos - 1) // 100 + 1 AS INTEGER) AS chunk,
       count(*) FILTER (WHERE event_name = 'INSERT') AS inserts,
       count(*) FILTER (WHERE event_name = 'REMOVE') AS removes,
       count(*) FILTER (WHERE event_name = 'MODIFY') AS modifies
FROM r GROUP BY 1, 2
