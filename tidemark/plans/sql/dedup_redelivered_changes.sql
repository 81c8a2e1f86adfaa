-- One row per event id: its earliest delivery.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS rn FROM change_records
) WHERE rn = 1
