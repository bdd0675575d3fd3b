WITH vocabulary AS (
    SELECT block, term, count(*) AS doc_frequency
    FROM term_counts WHERE split = 'train' GROUP BY block, term HAVING count(*) >= 2
    QUALIFY block = 'word' OR row_number() OVER (PARTITION BY block ORDER BY sum(term_count) DESC, term) <= 200000
), valued AS (
    SELECT *, (1 + ln(term_count)) * (1 + ln((1 + n) / (1 + doc_frequency))) AS value
    FROM term_counts JOIN vocabulary USING (block, term), (SELECT count(*) AS n FROM kept_prompts WHERE split = 'train')
    WHERE source <> 'request'
)
SELECT block, source, prompt_id, term, term_count, doc_frequency,
       value / sqrt(sum(value * value) OVER (PARTITION BY block, source, prompt_id)) AS weight
FROM valued
