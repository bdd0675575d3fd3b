WITH ranked AS (
    SELECT *, avg(is_fraud) OVER (PARTITION BY feature_set, model_version ORDER BY score DESC) AS share
    FROM labelled_scores WHERE split = 'validation'
), tied AS (
    SELECT feature_set, model_version, avg(share) FILTER (is_fraud = 1) AS pr_auc,
           2 * count(*) FILTER (is_fraud = 1 AND score >= 0.5) / (sum(is_fraud) + count(*) FILTER (score >= 0.5)) AS f1
    FROM ranked GROUP BY feature_set, model_version HAVING count(DISTINCT is_fraud) = 2
    QUALIFY pr_auc >= max(pr_auc) OVER (PARTITION BY feature_set) - 0.001
)
SELECT *, count(*) OVER (PARTITION BY feature_set) AS tied_models
FROM tied QUALIFY row_number() OVER (PARTITION BY feature_set ORDER BY f1 DESC, model_version) = 1
