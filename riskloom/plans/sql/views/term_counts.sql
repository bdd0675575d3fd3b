WITH texts AS (
    SELECT source, prompt_id, split, lower(text) AS text FROM kept_prompts
    UNION
    SELECT 'request', request_id, NULL, lower(prompt) FROM prompt_requests
), tokenised AS (
    SELECT * EXCLUDE (text), regexp_extract_all(text, '[\pL\pN_]{2,}') AS tokens FROM texts
), pieces AS (
    SELECT * EXCLUDE (text), ' ' || unnest(regexp_extract_all(text, '[^\pZ\t-\r\x85]+')) || ' ' AS piece FROM texts
), occurrences AS (
    SELECT * EXCLUDE (tokens), 'word' AS block,
           unnest(tokens || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(tokens, tokens[2:], true)]) AS term
    FROM tokenised
    UNION ALL
    SELECT source, prompt_id, split, 'char', unnest([substring(piece, i, n) FOR i IN range(1, length(piece) - n + 2)])
    FROM pieces, range(2, 6) AS sizes (n)
)
SELECT source, prompt_id, split, block, term, count(*) AS term_count FROM occurrences GROUP BY ALL
