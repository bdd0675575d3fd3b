SELECT count(*) AS input_rows, count(*) FILTER (reason IS NULL) AS output_rows,
       count(*) FILTER (reason = 'malformed') AS malformed_rows,
       count(*) FILTER (reason = 'zero_amount') AS zero_amount_rows
FROM loaded_payments
