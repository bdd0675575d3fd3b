WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY model_version, is_fraud ORDER BY score, transaction_id) - 1 AS place,
           count(*) OVER (PARTITION BY model_version, is_fraud) AS n
    FROM labelled_scores WHERE split = 'validation'
)
SELECT model_version, 'caught_fraud' AS pick, transaction_id, score FROM ordered WHERE is_fraud = 1 AND place = n // 2
UNION ALL SELECT model_version, 'missed_fraud', transaction_id, score FROM ordered WHERE is_fraud = 1 AND place = 0
UNION ALL SELECT model_version, 'false_alarm', transaction_id, score FROM ordered WHERE is_fraud = 0 AND place = n - 1
