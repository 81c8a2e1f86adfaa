-- Manifests that no account change follows within two hours, and account changes that follow no manifest so closely.
WITH m AS (SELECT DISTINCT snapshot_id, written_at FROM snapshot_manifests),
c AS (
  SELECT DISTINCT event_id, approx_created_at FROM change_records
  WHERE regexp_extract(event_source, '/([^/]+)/', 1) = 'customer_account'
)
SELECT 'silent_snapshot' AS kind, snapshot_id, CAST(NULL AS VARCHAR) AS event_id, written_at AS happened_at
FROM m WHERE NOT EXISTS (
  SELECT 1 FROM c WHERE approx_created_at >= written_at AND approx_created_at < written_at + INTERVAL 2 HOUR
)
UNION ALL
SELECT 'unannounced_change', NULL, event_id, approx_created_at
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE approx_created_at >= written_at AND approx_created_at < written_at + INTERVAL 2 HOUR
)
