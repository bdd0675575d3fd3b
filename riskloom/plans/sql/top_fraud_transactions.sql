SELECT * EXCLUDE (is_fraud) FROM valid_rows WHERE is_fraud = 1 ORDER BY amount DESC, transaction_id LIMIT 20
