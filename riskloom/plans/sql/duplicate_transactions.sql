SELECT transaction_id, first(transaction_id) OVER same AS first_transaction_id, count(*) OVER same AS group_rows,
       rest IS NOT DISTINCT FROM first(rest) OVER same AS exact_copy
FROM (SELECT *, [*COLUMNS('_balance_|is_')] AS rest FROM raw_rows)
WINDOW same AS (PARTITION BY step, type, amount, name_orig, name_dest ORDER BY transaction_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY transaction_id <> first_transaction_id
