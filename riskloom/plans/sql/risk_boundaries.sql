SELECT *, high_boundary IS NOT NULL AS achievable
FROM (SELECT DISTINCT model_version FROM labelled_scores WHERE split = 'validation')
LEFT JOIN validation_boundaries USING (model_version)
