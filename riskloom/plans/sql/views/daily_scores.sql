WITH dated AS (
    SELECT DISTINCT *, scored_at::DATE AS day, len([e FOR e IN [0, 0.1, 0.3, 0.5, 0.7, 0.9] IF score >= e]) AS bin
    FROM fraud_score_log WHERE score BETWEEN 0 AND 1 AND scored_at IS NOT NULL
)
SELECT model_version, day, count(*) AS scores, count(*) FILTER (score >= 0.5) AS alerts,
       alerts / scores AS alert_rate, avg(score) AS mean_score,
       [count(*) FILTER (bin = 1), count(*) FILTER (bin = 2), count(*) FILTER (bin = 3),
        count(*) FILTER (bin = 4), count(*) FILTER (bin = 5), count(*) FILTER (bin = 6)] AS histogram
FROM dated GROUP BY model_version, day
