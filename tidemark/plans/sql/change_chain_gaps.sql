-- Successive records of one row whose images don't join up.
WITH once AS (
  SELECT * FROM change_records QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1
),
chained AS (
  SELECT *, lag(event_id) OVER chain AS previous_event_id, lag(approx_created_at) OVER chain AS gap_start,
         lag(new_image) OVER chain AS left_image
  FROM once
  WINDOW chain AS (PARTITION BY event_source, keys.account_number, keys.created_at_year ORDER BY approx_created_at, event_id)
)
SELECT event_source, keys.account_number AS account_number, keys.created_at_year AS created_at_year,
       previous_event_id, event_id, gap_start, approx_created_at AS gap_end
FROM chained
WHERE previous_event_id IS NOT NULL AND old_image IS DISTINCT FROM left_image
