SELECT 'injection_prompts' AS source, prompt_id, split, text,
       CASE label WHEN 0 THEN 'SAFE' WHEN 1 THEN 'PROMPT_INJECTION' END AS label
FROM injection_prompts
UNION ALL
SELECT 'jailbreak_prompts', prompt_id, split, prompt,
       CASE type WHEN 'benign' THEN 'SAFE' WHEN 'jailbreak' THEN 'JAILBREAK' END
FROM jailbreak_prompts
