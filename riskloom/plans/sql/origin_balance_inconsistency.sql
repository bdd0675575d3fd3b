SELECT CASE WHEN abs(old_balance_orig - amount - new_balance_orig) <= 0.01 THEN '1. consistent (old - amount = new)'
            WHEN amount > old_balance_orig AND new_balance_orig = 0 THEN '2. amount exceeds balance, balance floored at 0'
            ELSE '3. other inconsistency' END AS origin_balance_state,
       count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       round(1e6 * fraud / transactions) / 1e4 AS fraud_rate_pct
FROM model_rows GROUP BY origin_balance_state
