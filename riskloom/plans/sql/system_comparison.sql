WITH judged AS (
    SELECT model_version, is_fraud, high_boundary,
           unnest(['existing_rule_flag', 'balance_drain_rule', 'model_at_medium', 'model_at_high']) AS system,
           coalesce(unnest([is_flagged_fraud = 1, old_balance_orig > 0 AND abs(amount - old_balance_orig) <= 0.01,
                            score >= medium_boundary, score >= high_boundary]), false) AS alert
    FROM labelled_scores LEFT JOIN validation_boundaries USING (model_version) WHERE split = 'test'
), counted AS (
    SELECT model_version, system,
           count(*) FILTER (is_fraud = 1 AND alert) AS tp,
           count(*) FILTER (is_fraud = 0 AND alert) AS fp,
           count(*) FILTER (is_fraud = 1 AND NOT alert) AS fn,
           count(*) FILTER (is_fraud = 0 AND NOT alert) AS tn
    FROM judged WHERE system NOT LIKE 'model%' OR high_boundary IS NOT NULL GROUP BY ALL
)
SELECT *, tp + fp AS alerts,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS fpr, fn / greatest(fn + tp, 1) AS fnr
FROM counted
