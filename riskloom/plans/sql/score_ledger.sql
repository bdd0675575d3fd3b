SELECT transaction_id, id IS NOT NULL AS in_model_scope, fraud_score, coalesce(level, 'LOW') AS risk_level,
       'trees-full-v2' AS model_version
FROM valid_rows LEFT JOIN tree_scores ON origin = 'ledger' AND id = transaction_id
