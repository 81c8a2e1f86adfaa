-- Clusters ending normally or with errors per UTC day of their first terminal event.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, detail.cluster_id AS cluster_id, detail.state AS state
  FROM cluster_status_events
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change' AND detail.cluster_id IS NOT NULL
),
t AS (
  SELECT cluster_id, event_time, state,
         row_number() OVER (PARTITION BY cluster_id ORDER BY event_time, state) AS rn
  FROM e WHERE state IN ('TERMINATED', 'TERMINATED_WITH_ERRORS')
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE state = 'TERMINATED') AS terminated,
       count(*) FILTER (WHERE state = 'TERMINATED_WITH_ERRORS') AS failed,
       count(*) FILTER (WHERE state = 'TERMINATED_WITH_ERRORS') / count(*) AS failure_rate
FROM t WHERE rn = 1 GROUP BY 1
