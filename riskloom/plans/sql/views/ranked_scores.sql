SELECT model_version, feature_set, split, score, is_fraud,
       count(*) FILTER (is_fraud = 1) OVER down AS tp,
       count(*) FILTER (is_fraud = 0) OVER down AS fp,
       count(*) FILTER (is_fraud = 0) OVER (PARTITION BY model_version, split, score) AS tied_legitimate,
       count(*) FILTER (is_fraud = 1) OVER whole AS frauds,
       count(*) FILTER (is_fraud = 0) OVER whole AS legitimate
FROM labelled_scores
WINDOW whole AS (PARTITION BY model_version, split), down AS (PARTITION BY model_version, split ORDER BY score DESC)
