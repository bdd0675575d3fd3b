WITH payments (transaction_id, type, a, o, n, d, e) AS (
    SELECT transaction_id, type, amount, abs(COLUMNS('_balance_')) FROM model_rows
)
SELECT transaction_id,
       format('amount {:,.2f}', a) AS log_amount,
       format('type {}', type) AS is_transfer,
       format('sender balance before {:,.2f}', o) AS log_old_balance_orig,
       format('sender balance after {:,.2f}', n) AS log_new_balance_orig,
       replace(format('sender balance changed by {:,.2f} vs amount {:,.2f}', o - n, a), '-0.00', '0.00')
           AS orig_balance_error,
       format('amount {:,.2f} vs sender balance {:,.2f}', a, o) AS log_amount_to_orig_balance,
       'sender balance before was zero: ' || IF(o = 0, 'yes', 'no') AS orig_zero_before,
       'amount exceeds sender balance: ' || IF(a > o + 0.01, 'yes', 'no') AS amount_exceeds_orig_balance,
       'entire sender balance moved: ' || IF(o > 0 AND abs(a - o) <= 0.01, 'yes', 'no') AS orig_fully_drained,
       format('recipient balance before {:,.2f}', d) AS log_old_balance_dest,
       format('recipient balance after {:,.2f}', e) AS log_new_balance_dest,
       replace(format('recipient balance changed by {:,.2f} vs amount {:,.2f}', e - d, a), '-0.00', '0.00')
           AS dest_balance_error,
       'recipient balance 0 before and after: ' || IF(d = 0 AND e = 0, 'yes', 'no') AS dest_zero_before_and_after
FROM payments
