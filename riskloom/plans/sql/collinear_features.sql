WITH placed AS (
    SELECT id, feature, value, list_position([f.name FOR f IN features], feature) AS place
    FROM feature_values, fraud_bundles WHERE origin = 'ledger' AND model_version = 'linear-full-v2'
)
SELECT a.feature AS feature_a, b.feature AS feature_b, abs(corr(a.value, b.value)) AS abs_correlation
FROM placed a JOIN placed b ON a.id = b.id AND a.place < b.place
GROUP BY a.feature, b.feature HAVING abs_correlation > 0.8 AND isfinite(abs_correlation)
