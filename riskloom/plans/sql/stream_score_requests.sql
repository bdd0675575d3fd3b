SELECT request_id, transaction_ref, id IS NOT NULL AS in_model_scope, fraud_score, coalesce(level, 'LOW') AS risk_level,
       'trees-full-v2' AS model_version
FROM checked_requests LEFT JOIN tree_scores ON origin = 'request' AND id = request_id WHERE problems = []
