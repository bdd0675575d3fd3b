WITH levels AS (
    SELECT model_version, unnest(['LOW', 'MEDIUM', 'HIGH']) AS risk_level,
           unnest([0, medium_boundary, high_boundary]) AS low, unnest([medium_boundary, high_boundary, 2]) AS high
    FROM validation_boundaries
)
SELECT l.model_version, risk_level, count(score) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       round(1e5 * fraud / nullif(transactions, 0)) / 1e3 AS fraud_rate_pct,
       round(1e4 * fraud / greatest(sum(fraud) OVER (PARTITION BY l.model_version), 1)) / 100 AS share_of_all_fraud_pct
FROM levels l LEFT JOIN labelled_scores s
    ON s.model_version = l.model_version AND split = 'test' AND score >= low AND score < high
GROUP BY l.model_version, risk_level
