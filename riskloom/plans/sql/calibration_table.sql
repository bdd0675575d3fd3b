WITH binned AS (
    SELECT *, [e FOR e IN [0, 0.1, 0.3, 0.5, 0.7, 0.9]::DOUBLE[] IF score >= e] AS passed
    FROM labelled_scores WHERE split = 'validation'
)
SELECT model_version, len(passed)::INTEGER AS bin, passed[-1] AS lower_edge, count(*) AS transactions,
       avg(score) AS mean_score, avg(is_fraud) AS observed_fraud_rate
FROM binned GROUP BY ALL
