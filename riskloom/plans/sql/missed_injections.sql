SELECT model_version, prompt_id, predicted, risk AS risk_score, left(text, 140) AS preview
FROM logged_predictions WHERE split = 'test' AND label = 'PROMPT_INJECTION' AND predicted <> label
