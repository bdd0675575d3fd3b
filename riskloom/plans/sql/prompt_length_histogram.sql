WITH scaled AS (
    SELECT label, length(text) AS chars, log10(max(length(text)) OVER ()) / 49 AS width FROM kept_prompts
), binned AS (
    SELECT label, width, least(floor(log10(chars) / width) + 1, 49)::INTEGER AS bin, count(*) AS prompts
    FROM scaled WHERE width > 0 GROUP BY ALL
)
SELECT label, bin, (bin - 1) * width AS lower_log10, prompts,
       prompts / width / sum(prompts) OVER (PARTITION BY label) AS density
FROM binned
