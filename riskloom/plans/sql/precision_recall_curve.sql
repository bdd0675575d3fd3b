SELECT DISTINCT model_version, score, tp, fp, tp / (tp + fp) AS precision, tp / nullif(frauds, 0) AS recall
FROM ranked_scores WHERE split = 'validation'
