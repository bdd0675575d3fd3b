SELECT count(*) AS steps_with_transactions, count(*) FILTER (fraud > 0) AS steps_with_fraud,
       count(*) FILTER (fraud = transactions) AS fraud_only_steps, min(fraud) AS min_fraud_per_step,
       median(fraud) AS median_fraud_per_step, max(fraud) AS max_fraud_per_step
FROM hourly_rows
