-- Account rows missing a number or a type.
SELECT * FROM account_snapshots WHERE account_number IS NULL OR type_of_account IS NULL
