SELECT type, count(*) AS transactions,
       round(1e4 * count(*) FILTER (abs(abs(new_balance_orig - old_balance_orig) - amount) <= 0.01) / transactions) / 100
           AS orig_change_matches_amount_pct,
       round(1e4 * count(*) FILTER (old_balance_orig = 0) / transactions) / 100 AS orig_zero_before_pct,
       count(*) FILTER (name_dest LIKE 'C%') AS customer_dest_rows,
       round(1e4 * count(*) FILTER (name_dest LIKE 'C%' AND abs(abs(new_balance_dest - old_balance_dest) - amount) <= 0.01)
             / nullif(customer_dest_rows, 0)) / 100 AS dest_change_matches_amount_pct,
       round(1e4 * count(*) FILTER (name_dest LIKE 'C%' AND old_balance_dest = 0 AND new_balance_dest = 0 AND amount > 0)
             / nullif(customer_dest_rows, 0)) / 100 AS dest_zero_before_and_after_pct
FROM raw_rows WHERE type IS NOT NULL GROUP BY type
