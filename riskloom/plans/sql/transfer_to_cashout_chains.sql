SELECT transfer_is_fraud, cashout_is_fraud, count(*) AS matched_pairs, count(DISTINCT transaction_id) AS distinct_transfers
FROM chain_pairs GROUP BY ALL
