SELECT * FROM ledger_rows
WHERE type IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL
  AND step BETWEEN 1 AND 744 AND is_fraud IN (0, 1) AND is_flagged_fraud IN (0, 1)
  AND amount > 0 AND COLUMNS('_balance_') >= 0 AND isfinite(COLUMNS('amount|_balance_'))
