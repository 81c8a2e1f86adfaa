-- Clusters whose latest state-change event reports WAITING.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, detail.cluster_id AS cluster_id, detail.name AS cluster_name,
         detail.state AS state
  FROM cluster_status_events
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change'
    AND detail.cluster_id IS NOT NULL AND detail.state IS NOT NULL
),
l AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY event_time DESC, event_id DESC) AS rn FROM e)
SELECT cluster_id, cluster_name, event_time AS waiting_since FROM l WHERE rn = 1 AND state = 'WAITING'
