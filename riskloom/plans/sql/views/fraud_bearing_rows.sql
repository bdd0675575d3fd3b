SELECT * FROM raw_rows
WHERE is_fraud IN (0, 1) AND type IN (SELECT type FROM ledger_rows WHERE is_fraud = 1)
