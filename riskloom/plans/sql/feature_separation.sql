WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
              + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
    FROM feature_values WHERE origin = 'ledger'
), measured AS (
    SELECT feature,
           (avg(mid_rank) FILTER (is_fraud = 1) - (sum(is_fraud) + 1) / 2) / nullif(sum(1 - is_fraud), 0) AS auc,
           avg(value) FILTER (is_fraud = 0) AS legit_mean, avg(value) FILTER (is_fraud = 1) AS fraud_mean,
           stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
    FROM ranked GROUP BY feature
)
SELECT feature, auc, 0.5 + abs(auc - 0.5) AS separation,
       CASE auc >= 0.5 WHEN true THEN 'higher = fraud' WHEN false THEN 'lower = fraud' END AS direction,
       * EXCLUDE (feature, auc)
FROM measured
