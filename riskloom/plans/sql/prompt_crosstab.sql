SELECT coalesce(p.split, 'All') AS split, coalesce(p.source, 'All') AS source, heading AS label,
       count(*) FILTER (heading IN (p.label, 'All')) AS prompts, round(1e3 * prompts / count(*)) / 10 AS share_pct
FROM kept_prompts p, (SELECT unnest(['SAFE', 'PROMPT_INJECTION', 'JAILBREAK', 'All']) AS heading)
GROUP BY heading, ROLLUP (p.split, p.source)
