WITH vocabulary AS (
    SELECT unnest(terms, recursive := true) FROM prompt_bundles WHERE model_version = 'words-chars-v2'
)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY weight DESC, term))::INTEGER AS position, term, weight
FROM vocabulary UNPIVOT (weight FOR label IN (w_safe AS 'SAFE', w_injection AS 'PROMPT_INJECTION', w_jailbreak AS 'JAILBREAK'))
WHERE block = 'word' QUALIFY position <= 12
