-- Change records cut into batches: per UTC minute, chunks of 100 in (change time, event id) order.
WITH r AS (
  SELECT timezone('UTC', date_trunc('minute', timezone('UTC', approx_created_at))) AS window_start, approx_created_at,
         row_number() OVER (PARTITION BY date_trunc('minute', timezone('UTC', approx_created_at))
                            ORDER BY approx_created_at, event_id) AS pos
  FROM change_records
)
SELECT window_start, CAST((pos - 1) // 100 + 1 AS INTEGER) AS chunk, count(*) AS n_records,
       min(approx_created_at) AS first_at, max(approx_created_at) AS last_at
FROM r GROUP BY 1, 2
