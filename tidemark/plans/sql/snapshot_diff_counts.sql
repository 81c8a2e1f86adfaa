-- Customers and accounts new, gone or changed between consecutive snapshots.
WITH ids AS (SELECT snapshot_id FROM customer_snapshots UNION SELECT snapshot_id FROM account_snapshots),
t AS (SELECT i.snapshot_id AS n FROM ids i WHERE EXISTS (SELECT 1 FROM ids j WHERE j.snapshot_id = i.snapshot_id - 1)),
cs AS (SELECT snapshot_id, customer_id AS k,
              list_sort(list(DISTINCT {'f': first_name, 'l': last_name, 'g': gender, 's': state})) AS v
       FROM customer_snapshots WHERE customer_id IS NOT NULL GROUP BY 1, 2),
acs AS (SELECT snapshot_id, account_number AS k,
               list_sort(list(DISTINCT {'c': customer_id, 't': type_of_account, 'a': created_at})) AS v
        FROM account_snapshots WHERE account_number IS NOT NULL GROUP BY 1, 2),
cd AS (SELECT t.n,
         (SELECT count(*) FROM cs a WHERE a.snapshot_id = t.n AND NOT EXISTS (SELECT 1 FROM cs b WHERE b.snapshot_id = t.n - 1 AND b.k = a.k)) AS new_c,
         (SELECT count(*) FROM cs b WHERE b.snapshot_id = t.n - 1 AND NOT EXISTS (SELECT 1 FROM cs a WHERE a.snapshot_id = t.n AND b.k = a.k)) AS gone_c,
         (SELECT count(*) FROM cs a JOIN cs b ON a.k = b.k AND b.snapshot_id = t.n - 1 WHERE a.snapshot_id = t.n AND a.v IS DISTINCT FROM b.v) AS chg_c,
         (SELECT count(*) FROM acs a WHERE a.snapshot_id = t.n AND NOT EXISTS (SELECT 1 FROM acs b WHERE b.snapshot_id = t.n - 1 AND b.k = a.k)) AS new_a,
         (SELECT count(*) FROM acs b WHERE b.snapshot_id = t.n - 1 AND NOT EXISTS (SELECT 1 FROM acs a WHERE a.snapshot_id = t.n AND b.k = a.k)) AS gone_a,
         (SELECT count(*) FROM acs a JOIN acs b ON a.k = b.k AND b.snapshot_id = t.n - 1 WHERE a.snapshot_id = t.n AND a.v IS DISTINCT FROM b.v) AS chg_a
       FROM t)
SELECT CAST(n AS INTEGER) AS to_snapshot, new_c AS new_customers, gone_c AS gone_customers, chg_c AS changed_customers,
       new_a AS new_accounts, gone_a AS gone_accounts, chg_a AS changed_accounts
FROM cd
