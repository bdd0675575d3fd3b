SELECT transaction_id,
       EXISTS (SELECT 1 FROM raw_rows c
               WHERE c.type = 'CASH_OUT' AND c.is_fraud = 1 AND c.step = t.step AND c.amount = t.amount) AS chained
FROM raw_rows t WHERE type = 'TRANSFER' AND is_fraud = 1
