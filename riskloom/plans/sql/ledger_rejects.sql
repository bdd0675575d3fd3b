WITH judged AS (
    SELECT transaction_id, [v FOR v IN [
        IF(amount = 0, 'zero_amount', NULL),
        IF(type || name_orig || name_dest || step || is_fraud || is_flagged_fraud || amount || old_balance_orig
           || new_balance_orig || old_balance_dest || new_balance_dest IS NULL, 'missing_value', NULL),
        IF(step < 1 OR step > 744, 'step_out_of_range', NULL),
        IF(amount < 0, 'negative_amount', NULL),
        IF(least(old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest) < 0, 'negative_balance', NULL),
        IF(is_fraud NOT IN (0, 1) OR is_flagged_fraud NOT IN (0, 1), 'bad_flag', NULL)
    ] IF v IS NOT NULL] AS violations
    FROM raw_rows
)
SELECT transaction_id, violations[1] AS reason, violations FROM judged WHERE len(violations) > 0
