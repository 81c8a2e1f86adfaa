-- Account rows with the UTC creation year as text.
SELECT *, strftime(timezone('UTC', created_at), '%Y') AS created_at_year FROM account_snapshots
