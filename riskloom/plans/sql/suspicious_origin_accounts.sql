SELECT name_orig, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       string_agg(DISTINCT type, ',' ORDER BY type) AS types_used, round(fsum(amount), 2) AS total_amount,
       min(step) AS first_step, max(step) AS last_step
FROM valid_rows GROUP BY name_orig HAVING transactions > 1 AND fraud > 0
ORDER BY fraud DESC, total_amount DESC, name_orig LIMIT 20
