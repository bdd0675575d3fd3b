SELECT type, ['legitimate', 'fraud'][is_fraud + 1] AS class, count(*) AS transactions,
       round((100 * sum(amount::DECIMAL(30, 6)))::DOUBLE / count(*)) / 100 AS avg_amount,
       round(min(amount), 2) AS min_amount, round(max(amount), 2) AS max_amount, round(fsum(amount), 2) AS total_amount
FROM model_rows GROUP BY type, is_fraud
