SELECT *, 1 - p_safe AS risk,
       CASE greatest(p_safe, p_injection, p_jailbreak)
           WHEN p_jailbreak THEN 'JAILBREAK' WHEN p_injection THEN 'PROMPT_INJECTION' ELSE 'SAFE' END AS predicted
FROM (SELECT DISTINCT * FROM prompt_score_log) JOIN all_prompts USING (source, prompt_id)
WHERE label IS NOT NULL AND p_safe BETWEEN 0 AND 1 AND p_injection BETWEEN 0 AND 1 AND p_jailbreak BETWEEN 0 AND 1
