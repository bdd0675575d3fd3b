WITH bundle AS (
    SELECT * FROM prompt_bundles WHERE model_version = 'words-chars-v2'
), valued AS (
    SELECT *, (1 + ln(term_count)) * idf AS value
    FROM term_counts JOIN (SELECT unnest(terms, recursive := true) FROM bundle) USING (block, term)
    WHERE source = 'request'
), scaled AS (
    SELECT *, value / sqrt(sum(value * value) OVER (PARTITION BY prompt_id, block)) AS x FROM valued
), sums AS (
    SELECT prompt_id AS request_id, sum(x * w_safe) AS s, sum(x * w_injection) AS i, sum(x * w_jailbreak) AS j
    FROM scaled GROUP BY ALL
), odds AS (
    SELECT request_id, received_at, length(prompt)::INTEGER AS chars, review_threshold, flag_threshold,
           IF(chars BETWEEN 1 AND 20000,
              [exp(b_safe + coalesce(s, 0)), exp(b_injection + coalesce(i, 0)), exp(b_jailbreak + coalesce(j, 0))],
              NULL) AS e
    FROM (SELECT DISTINCT * FROM prompt_requests) LEFT JOIN sums USING (request_id), bundle
)
SELECT request_id, received_at, chars,
       e[1] / list_sum(e) AS p_safe, e[2] / list_sum(e) AS p_injection, e[3] / list_sum(e) AS p_jailbreak,
       CASE list_max(e) WHEN e[3] THEN 'JAILBREAK' WHEN e[2] THEN 'PROMPT_INJECTION' WHEN e[1] THEN 'SAFE' END
           AS classification,
       1 - p_safe AS risk_score,
       CASE WHEN e IS NULL THEN 'REJECT' WHEN risk_score >= flag_threshold THEN 'FLAG'
            WHEN risk_score >= review_threshold THEN 'REVIEW' ELSE 'ALLOW' END AS action
FROM odds
