WITH weights AS (
    SELECT intercept, unnest(features, recursive := true) FROM fraud_bundles WHERE model_version = 'linear-full-v2'
), parts AS (
    SELECT id, feature, weight * (value - avg(value) OVER (PARTITION BY feature)) / scale AS contribution,
           intercept + sum(weight * (value - mean) / scale) OVER (PARTITION BY id) AS log_odds
    FROM feature_values JOIN weights ON name = feature WHERE origin = 'ledger'
)
SELECT * FROM (SELECT id AS transaction_id, avg(log_odds) OVER () AS base_value, log_odds, feature, contribution FROM parts)
PIVOT (first(contribution) FOR feature IN (
    'log_amount', 'is_transfer', 'log_old_balance_orig', 'log_new_balance_orig', 'orig_balance_error',
    'log_amount_to_orig_balance', 'orig_zero_before', 'amount_exceeds_orig_balance', 'orig_fully_drained',
    'log_old_balance_dest', 'log_new_balance_dest', 'dest_balance_error', 'dest_zero_before_and_after'))
