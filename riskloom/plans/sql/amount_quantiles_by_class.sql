SELECT is_fraud, count(*) AS transactions, avg(amount) AS mean, stddev_samp(amount) AS stddev, min(amount) AS min_amount,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
       quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount
FROM fraud_bearing_rows WHERE amount IS NOT NULL GROUP BY is_fraud
