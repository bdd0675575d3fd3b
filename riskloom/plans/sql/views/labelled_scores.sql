SELECT *
FROM (SELECT DISTINCT * FROM fraud_score_log) JOIN ledger_rows USING (transaction_id)
WHERE score BETWEEN 0 AND 1 AND is_fraud IN (0, 1)
