WITH winners AS (
    SELECT * EXCLUDE (issued_at) FROM ledger_corrections
    WHERE transaction_id IS NOT NULL AND type IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL
      AND step BETWEEN 1 AND 744 AND is_fraud IN (0, 1) AND is_flagged_fraud IN (0, 1)
      AND amount > 0 AND COLUMNS('_balance_') >= 0 AND isfinite(COLUMNS('amount|_balance_'))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * FROM valid_rows ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * FROM winners
