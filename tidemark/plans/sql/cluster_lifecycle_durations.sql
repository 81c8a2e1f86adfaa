-- Per cluster: first STARTING, first terminal event and its state, seconds between, WAITING events.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, detail.cluster_id AS cluster_id, detail.state AS state
  FROM cluster_status_events
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change' AND detail.cluster_id IS NOT NULL
),
t AS (
  SELECT cluster_id, event_time, state,
         row_number() OVER (PARTITION BY cluster_id ORDER BY event_time, state) AS rn
  FROM e WHERE state IN ('TERMINATED', 'TERMINATED_WITH_ERRORS')
),
s AS (SELECT cluster_id, min(event_time) FILTER (WHERE state = 'STARTING') AS started_at,
             count(*) FILTER (WHERE state = 'WAITING') AS n_waiting
      FROM e GROUP BY cluster_id)
SELECT s.cluster_id, s.started_at, t.event_time AS ended_at, t.state AS final_state,
       (epoch_us(t.event_time) - epoch_us(s.started_at)) / 1000000.0 AS seconds_up, s.n_waiting
FROM s LEFT JOIN t ON t.cluster_id = s.cluster_id AND t.rn = 1
