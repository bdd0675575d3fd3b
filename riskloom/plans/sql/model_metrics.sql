WITH counted AS (
    SELECT model_version, split,
           count(*) FILTER (is_fraud = 1 AND score >= 0.5) AS tp,
           count(*) FILTER (is_fraud = 0 AND score >= 0.5) AS fp,
           count(*) FILTER (is_fraud = 1 AND NOT score >= 0.5) AS fn,
           count(*) FILTER (is_fraud = 0 AND NOT score >= 0.5) AS tn,
           avg((legitimate - r.fp + tied_legitimate / 2) / nullif(legitimate, 0)) FILTER (is_fraud = 1) AS roc_auc,
           avg(r.tp / (r.tp + r.fp)) FILTER (is_fraud = 1 AND legitimate > 0) AS pr_auc
    FROM ranked_scores r GROUP BY model_version, split
)
SELECT * EXCLUDE (roc_auc, pr_auc), tp + fp AS alerts,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS fpr, fn / greatest(fn + tp, 1) AS fnr, roc_auc, pr_auc
FROM counted
