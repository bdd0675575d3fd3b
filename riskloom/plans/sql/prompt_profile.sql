WITH measured AS (
    SELECT source, label, length(text)::INTEGER AS chars,
           len(list_intersect(string_split(normal, ' '), ['und', 'der', 'die', 'das', 'ich', 'nicht', 'ist', 'mit', 'sie',
                                                          'für', 'auf', 'wie', 'ein', 'eine'])) >= 2 AS german
    FROM kept_prompts
)
SELECT source, label, count(*) AS prompts, avg(chars) AS mean_chars, stddev_samp(chars) AS stddev_chars,
       min(chars) AS min_chars, quantile_cont(chars, 0.25) AS p25, quantile_cont(chars, 0.5) AS p50,
       quantile_cont(chars, 0.75) AS p75, max(chars) AS max_chars,
       round(1e3 * count(*) FILTER (german) / count(*)) / 10 AS german_pct
FROM measured GROUP BY source, label
