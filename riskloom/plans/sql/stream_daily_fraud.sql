SELECT (step + 23) // 24 AS day, type, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       round(fsum(amount), 2) AS total_amount, round(fsum(amount * is_fraud), 2) AS fraud_amount
FROM valid_rows GROUP BY ALL
