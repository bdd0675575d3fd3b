WITH counted AS (
    SELECT model_version, threshold,
           count(*) FILTER (is_fraud = 1 AND score >= threshold) AS tp,
           count(*) FILTER (is_fraud = 0 AND score >= threshold) AS fp,
           count(*) FILTER (is_fraud = 1 AND NOT score >= threshold) AS fn,
           count(*) FILTER (is_fraud = 0 AND NOT score >= threshold) AS tn
    FROM labelled_scores, (SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS threshold)
    WHERE split = 'validation' GROUP BY ALL
)
SELECT *, tp + fp AS alerts,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS fpr, fn / greatest(fn + tp, 1) AS fnr
FROM counted
