SELECT step % 24 AS hour_of_day, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       round(1e6 * fraud / transactions) / 1e4 AS fraud_rate_pct, count(*) FILTER (is_fraud = 0) AS legitimate
FROM valid_rows GROUP BY hour_of_day
