SELECT received_at::DATE AS day, hour(received_at)::INTEGER AS hour, action, count(*) AS requests,
       avg(risk_score) AS mean_risk, max(risk_score) AS max_risk
FROM screened_prompts GROUP BY ALL
