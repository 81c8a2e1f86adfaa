-- Per account number: first and last snapshot, presence count, gap flag and owners.
SELECT account_number, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
       CAST(count(DISTINCT snapshot_id) AS INTEGER) AS n_snapshots,
       max(snapshot_id) - min(snapshot_id) + 1 > count(DISTINCT snapshot_id) AS has_gap,
       count(DISTINCT customer_id) AS n_owners
FROM account_snapshots WHERE account_number IS NOT NULL GROUP BY account_number
