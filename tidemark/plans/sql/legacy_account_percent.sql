-- Retired-type account rows over customer rows, 100 * round(n / c, 2) half-up.
WITH ids AS (SELECT snapshot_id FROM customer_snapshots UNION SELECT snapshot_id FROM account_snapshots),
c AS (SELECT snapshot_id, count(*) AS c FROM customer_snapshots GROUP BY snapshot_id),
a AS (SELECT snapshot_id,
             count(*) FILTER (WHERE type_of_account IS NOT NULL
                              AND type_of_account NOT IN ('checking', 'forex', 'retirement', 'saving', 'trading')) AS n
      FROM account_snapshots GROUP BY snapshot_id)
SELECT ids.snapshot_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_out_of_domain,
       CAST(coalesce(c.c, 0) AS BIGINT) AS customer_rows,
       CASE WHEN coalesce(c.c, 0) > 0 THEN CAST((200 * coalesce(a.n, 0) + c.c) // (2 * c.c) AS DECIMAL(10, 2)) END AS legacy_pct
FROM ids LEFT JOIN c ON c.snapshot_id = ids.snapshot_id LEFT JOIN a ON a.snapshot_id = ids.snapshot_id
