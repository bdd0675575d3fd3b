WITH listed AS (
    SELECT case_id, factors, json_extract(answer, '$.reasons[*]') AS reasons FROM case_replies
), given AS (
    SELECT case_id, factors, generate_subscripts(reasons, 1)::INTEGER AS position,
           unnest(reasons) ->> '$.feature' AS feature, unnest(reasons) ->> '$.direction' AS direction
    FROM listed
), matched AS (
    SELECT *, list_last([f FOR f IN factors IF f.feature = given.feature]) AS factor FROM given
)
SELECT case_id, position, feature,
       CASE WHEN factor IS NULL THEN 'unknown_feature'
            WHEN direction = IF(factor.contribution > 0, 'increases risk', 'decreases risk') THEN 'kept'
            ELSE 'wrong_direction' END AS verdict,
       IF(verdict = 'kept', factor.contribution, NULL) AS contribution
FROM matched
