-- Deliveries more than 600 seconds after the change.
SELECT event_id,
       coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown') AS table_name,
       event_name, approx_created_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(approx_created_at)) / 1000000.0 AS lag_seconds
FROM change_records
WHERE epoch_us(arrived_at) - epoch_us(approx_created_at) > 600000000
