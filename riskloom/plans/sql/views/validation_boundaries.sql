SELECT model_version,
       min(score) FILTER (100 * tp >= 90 * (tp + fp)) AS medium_boundary,
       min(score) FILTER (100 * tp >= 99 * (tp + fp)) AS high_boundary
FROM ranked_scores WHERE split = 'validation' GROUP BY model_version HAVING high_boundary IS NOT NULL
