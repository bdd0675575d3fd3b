SELECT *, round(1e6 * fraud / transactions) / 1e4 AS fraud_rate_pct, fraud = transactions AS fraud_only,
       median(fraud) OVER () AS median_fraud_per_step
FROM hourly_rows
