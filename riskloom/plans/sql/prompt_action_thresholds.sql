WITH curve AS (
    SELECT model_version, risk, count(*) OVER down AS alerts, count(*) FILTER (label <> 'SAFE') OVER down AS caught,
           count(*) FILTER (label <> 'SAFE') OVER (PARTITION BY model_version) AS unsafe
    FROM logged_predictions WHERE split = 'train' WINDOW down AS (PARTITION BY model_version ORDER BY risk DESC)
), found AS (
    SELECT model_version, min(risk) FILTER (20 * caught >= 19 * alerts) AS flag,
           max(risk) FILTER (20 * caught >= 19 * unsafe) AS review
    FROM curve GROUP BY model_version HAVING flag IS NOT NULL
), actions AS (
    SELECT model_version, unnest(['REVIEW', 'FLAG']) AS action, unnest([least(review, flag), flag]) AS threshold FROM found
)
SELECT a.model_version, action, threshold,
       count(*) FILTER (risk >= threshold AND label <> 'SAFE') AS tp,
       count(*) FILTER (risk >= threshold AND label = 'SAFE') AS fp,
       count(*) FILTER (risk < threshold AND label <> 'SAFE') AS fn,
       count(*) FILTER (risk < threshold AND label = 'SAFE') AS tn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
FROM actions a LEFT JOIN logged_predictions p ON p.model_version = a.model_version AND split = 'test'
GROUP BY a.model_version, action, threshold
