SELECT (old_balance_orig > 0 AND abs(amount - old_balance_orig) < 0.01)::INTEGER AS drains_origin,
       (greatest(old_balance_dest, new_balance_dest) = 0)::INTEGER AS dest_stays_zero,
       count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       round(1e6 * fraud / transactions) / 1e4 AS fraud_rate_pct
FROM model_rows GROUP BY drains_origin, dest_stays_zero
