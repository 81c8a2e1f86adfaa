-- Rows whose non-NULL key repeats within the snapshot.
WITH kc AS (SELECT snapshot_id, customer_id AS k, count(*) AS n FROM customer_snapshots GROUP BY ALL),
ka AS (SELECT snapshot_id, account_number AS k, count(*) AS n FROM account_snapshots GROUP BY ALL)
SELECT snapshot_id, 'customers' AS table_name,
       CAST(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n ELSE 0 END) AS BIGINT) AS duplicate_rows
FROM kc GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'accounts', CAST(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n ELSE 0 END) AS BIGINT)
FROM ka GROUP BY snapshot_id
