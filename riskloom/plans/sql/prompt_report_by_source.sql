WITH counted AS (
    SELECT model_version, source, heading, count(*) FILTER (label = heading) AS support, count(*) AS source_rows,
           count(*) FILTER (label = heading AND predicted = heading) AS c, count(*) FILTER (predicted = heading) AS p
    FROM logged_predictions, (SELECT unnest(['SAFE', 'PROMPT_INJECTION', 'JAILBREAK']) AS heading)
    WHERE split = 'test' GROUP BY ALL
)
SELECT * EXCLUDE (c, p) RENAME (heading AS label), c / support AS recall, 2 * c / (p + support) AS f1,
       avg(2 * c / (p + support)) OVER (PARTITION BY model_version, source) AS macro_f1
FROM counted WHERE support > 0
