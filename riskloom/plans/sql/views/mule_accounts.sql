SELECT name_dest,
       count(*) FILTER (is_fraud = 1) AS fraud_received,
       count(*) FILTER (is_fraud = 0) AS legitimate_received,
       round(sum(amount) FILTER (is_fraud = 1), 2) AS fraud_amount_received,
       min(step) FILTER (is_fraud = 1) AS first_fraud_step,
       max(step) FILTER (is_fraud = 1) AS last_fraud_step
FROM valid_rows GROUP BY name_dest HAVING fraud_received >= 2
