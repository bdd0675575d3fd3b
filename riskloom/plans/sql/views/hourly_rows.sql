SELECT step, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud
FROM ledger_rows WHERE step IS NOT NULL AND is_fraud IN (0, 1) GROUP BY step
