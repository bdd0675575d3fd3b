SELECT is_fraud, count(*) AS transactions,
       100 * count(*) FILTER (new_balance_orig = 0) / transactions AS origin_emptied_pct,
       100 * count(*) FILTER (abs(amount - old_balance_orig) <= 1e-8 + 1e-5 * abs(old_balance_orig)) / transactions
           AS full_balance_moved_pct,
       100 * count(*) FILTER (old_balance_orig = 0) / transactions AS origin_zero_before_pct,
       100 * count(*) FILTER (old_balance_dest = 0 AND new_balance_dest = 0) / transactions
           AS dest_zero_before_and_after_pct
FROM fraud_bearing_rows GROUP BY is_fraud
