SELECT type, is_fraud, count(*) AS transactions,
       count(*) FILTER (amount = 0) AS zero_amount,
       count(*) FILTER (amount = 0 AND old_balance_orig = 0) AS zero_amount_from_empty,
       count(*) FILTER (is_flagged_fraud = 1) AS flagged,
       count(*) FILTER (amount > 2e5) AS over_200k,
       count(*) FILTER (amount > 1e7) AS over_10m,
       count(*) FILTER (name_dest LIKE 'M%' AND (old_balance_dest <> 0 OR new_balance_dest <> 0)) AS merchant_with_balance,
       count(*) FILTER (amount > old_balance_orig + 0.01) AS exceeds_balance,
       min(amount) FILTER (is_flagged_fraud = 1) AS min_flagged_amount,
       count(DISTINCT name_orig) AS senders, count(DISTINCT name_dest) AS recipients
FROM raw_rows WHERE type IS NOT NULL AND is_fraud IN (0, 1) GROUP BY ALL
