-- Status events reporting a waiting or failed cluster, one per event id.
SELECT DISTINCT ON (event_id) event_id, event_time, detail.cluster_id AS cluster_id, detail.name AS cluster_name,
       detail.state AS state, detail.message AS message
FROM cluster_status_events
WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change'
  AND detail.state IN ('WAITING', 'TERMINATED_WITH_ERRORS')
