WITH payments (origin, id, is_fraud, type, a, o, n, d, e) AS (
    SELECT 'ledger', transaction_id, is_fraud, type, amount, COLUMNS('_balance_') FROM valid_rows
    UNION ALL
    SELECT 'request', request_id, NULL, type, amount, COLUMNS('_balance_') FROM checked_requests WHERE problems = []
)
SELECT origin, id,
       ln(1 + a) AS log_amount,
       (type = 'TRANSFER')::INTEGER AS is_transfer,
       ln(1 + o) AS log_old_balance_orig,
       ln(1 + n) AS log_new_balance_orig,
       sign(o - a - n) * ln(1 + abs(o - a - n)) AS orig_balance_error,
       ln(1 + a) - ln(1 + o) AS log_amount_to_orig_balance,
       (o = 0)::INTEGER AS orig_zero_before,
       (a > o + 0.01)::INTEGER AS amount_exceeds_orig_balance,
       (o > 0 AND abs(a - o) <= 0.01)::INTEGER AS orig_fully_drained,
       ln(1 + d) AS log_old_balance_dest,
       ln(1 + e) AS log_new_balance_dest,
       sign(d + a - e) * ln(1 + abs(d + a - e)) AS dest_balance_error,
       (d = 0 AND e = 0)::INTEGER AS dest_zero_before_and_after,
       is_fraud
FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')
