-- Seconds that clusters were up and idle per UTC day, each stretch between two events split at midnight.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, timezone('UTC', event_time) AS moment, detail.cluster_id AS cluster_id, upper(detail.state) AS state
  FROM cluster_status_events
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change' AND detail.cluster_id IS NOT NULL
    AND detail.state IS NOT NULL AND event_time IS NOT NULL
),
stretches AS (
  SELECT cluster_id, state, moment AS since,
         coalesce(lead(moment) OVER (PARTITION BY cluster_id ORDER BY moment, event_id), (SELECT max(moment) FROM e)) AS until
  FROM e
),
days AS (
  SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) AS midnight
  FROM (SELECT unnest(generate_series(date_trunc('day', min(moment)), max(moment), INTERVAL 1 DAY)) AS d FROM e)
),
pieces AS (
  SELECT day, cluster_id, state,
         epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight)) AS micros
  FROM stretches JOIN days ON since < midnight + INTERVAL 1 DAY AND until > midnight
  WHERE since < until AND state NOT IN ('TERMINATING', 'TERMINATED', 'TERMINATED_WITH_ERRORS')
)
SELECT day, count(DISTINCT cluster_id) AS n_clusters, sum(micros) / 1000000.0 AS up_seconds,
       coalesce(sum(micros) FILTER (state = 'WAITING'), 0) / 1000000.0 AS idle_seconds,
       coalesce(sum(micros) FILTER (state = 'WAITING'), 0) / sum(micros) AS idle_share
FROM pieces GROUP BY day
