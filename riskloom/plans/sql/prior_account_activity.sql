SELECT transaction_id,
       count(*) OVER sent AS prior_sent, round(coalesce(sum(amount) OVER sent, 0), 2) AS prior_sent_amount,
       count(*) OVER received AS prior_received, round(coalesce(sum(amount) OVER received, 0), 2) AS prior_received_amount,
       step - max(step) OVER received AS steps_since_received
FROM valid_rows
WINDOW sent AS (PARTITION BY name_orig ORDER BY step, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       received AS (PARTITION BY name_dest ORDER BY step, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
