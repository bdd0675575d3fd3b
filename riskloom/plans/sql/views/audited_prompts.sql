WITH normalised AS (
    SELECT *, lower(trim(regexp_replace(coalesce(text, ''), '[\pZ\t-\r\x85]+', ' ', 'g'))) AS normal FROM all_prompts
)
SELECT *, CASE
    WHEN label IS NULL THEN 'unknown_label'
    WHEN normal = '' THEN 'empty'
    WHEN count(DISTINCT label) OVER (PARTITION BY normal) > 1 THEN 'conflicting_label'
    WHEN row_number() OVER (PARTITION BY normal, label, split ORDER BY source, prompt_id) > 1 THEN 'duplicate'
    WHEN split = 'test' AND bool_or(split = 'train') OVER (PARTITION BY normal, label) THEN 'test_leak'
    ELSE 'kept' END AS outcome
FROM normalised
