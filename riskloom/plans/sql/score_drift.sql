WITH bins AS (
    SELECT model_version, day, scores, unnest(histogram) AS n, generate_subscripts(histogram, 1) AS bin FROM daily_scores
), compared AS (
    SELECT *, sum(n) OVER history - n AS earlier, sum(scores) OVER history - scores AS baseline
    FROM bins WINDOW history AS (PARTITION BY model_version, bin ORDER BY day)
)
SELECT model_version, day, scores, baseline::BIGINT AS baseline_scores,
       round(5e5 * sum(abs(n * baseline - earlier * scores)) / nullif(scores * baseline, 0)) / 1e6 AS drift,
       coalesce(drift > 0.1, false) AS drifted
FROM compared GROUP BY model_version, day, scores, baseline
