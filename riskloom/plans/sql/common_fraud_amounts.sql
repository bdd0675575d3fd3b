SELECT (row_number() OVER (ORDER BY count(*) DESC, amount))::INTEGER AS position, amount, count(*) AS frauds
FROM ledger_rows WHERE is_fraud = 1 AND type IS NOT NULL AND isfinite(amount) GROUP BY amount
QUALIFY position <= 5
