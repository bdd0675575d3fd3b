WITH counted AS (
    SELECT model_version, split, heading, count(*) FILTER (label = heading) AS support,
           count(*) FILTER (label = heading AND predicted = 'SAFE') AS predicted_safe,
           count(*) FILTER (label = heading AND predicted = 'PROMPT_INJECTION') AS predicted_injection,
           count(*) FILTER (label = heading AND predicted = 'JAILBREAK') AS predicted_jailbreak,
           count(*) FILTER (label = heading AND predicted = heading) AS c, count(*) FILTER (predicted = heading) AS p
    FROM logged_predictions, (SELECT unnest(['SAFE', 'PROMPT_INJECTION', 'JAILBREAK']) AS heading) GROUP BY ALL
)
SELECT * EXCLUDE (c, p) RENAME (heading AS label), c / greatest(p, 1) AS precision, c / greatest(support, 1) AS recall,
       2 * c / greatest(p + support, 1) AS f1,
       avg(2 * c / nullif(p + support, 0)) OVER (PARTITION BY model_version, split) AS macro_f1
FROM counted
