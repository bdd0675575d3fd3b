SELECT t.transaction_id, t.step, t.amount, t.is_fraud AS transfer_is_fraud, c.is_fraud AS cashout_is_fraud,
       c.transaction_id AS cashout_id, t.name_dest = c.name_orig AS linked
FROM valid_rows t JOIN valid_rows c USING (step, amount)
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
