WITH RECURSIVE bundle AS (
    SELECT * FROM fraud_bundles WHERE model_version = 'trees-full-v2'
), tree_nodes AS (
    SELECT unnest(nodes, recursive := true) FROM bundle
), walk AS (
    SELECT origin, id, tree_id, node_id FROM payment_features, tree_nodes WHERE node_id = 0
    UNION ALL
    SELECT origin, id, tree_id, IF(value < threshold, left_id, right_id)
    FROM walk JOIN tree_nodes USING (tree_id, node_id) JOIN feature_values USING (origin, id, feature)
), margins AS (
    SELECT origin, id, sum(leaf_value) AS leaves FROM walk JOIN tree_nodes USING (tree_id, node_id) GROUP BY ALL
)
SELECT origin, id, 1 / (1 + exp(-intercept - leaves)) AS fraud_score,
       CASE WHEN fraud_score >= high_boundary THEN 'HIGH' WHEN fraud_score >= medium_boundary THEN 'MEDIUM' END AS level
FROM margins, bundle
