WITH records AS (
    SELECT
        coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown') AS table_name,
        CAST(approx_created_at AT TIME ZONE 'UTC' AS DATE) AS day,
        date_trunc('minute', approx_created_at) AS minute,
        greatest(epoch_us(arrived_at) - epoch_us(date_trunc('minute', approx_created_at)) - 60000000, 0) / 1000000.0 AS late_by
    FROM change_records
),
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY table_name, day ORDER BY late_by) AS share FROM records
)
SELECT
    table_name,
    day,
    count(*) AS n_records,
    count(*) FILTER (late_by > 0) AS late_records,
    count(DISTINCT minute) FILTER (late_by > 0) AS late_minutes,
    CAST(max(late_by) AS DOUBLE) AS max_lateness,
    CAST(min(late_by) FILTER (share >= 0.99) AS DOUBLE) AS allowance_99
FROM ranked
GROUP BY table_name, day
