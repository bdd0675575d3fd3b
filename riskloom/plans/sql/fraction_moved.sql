SELECT is_fraud, count(*) AS transactions, avg(f) AS mean, stddev_samp(f) AS stddev, min(f) AS min_fraction,
       quantile_cont(f, 0.25) AS p25, quantile_cont(f, 0.5) AS p50, quantile_cont(f, 0.75) AS p75, max(f) AS max_fraction
FROM (SELECT is_fraud, least(amount / old_balance_orig, 10) AS f
      FROM fraud_bearing_rows WHERE amount IS NOT NULL AND old_balance_orig > 0)
GROUP BY is_fraud
