SELECT count(*) AS fraud_pairs, count(*) FILTER (linked) AS transfer_dest_is_cashout_origin,
       count(*) FILTER (cashout_id = transaction_id::HUGEINT + 1) AS cashout_is_next_row
FROM chain_pairs WHERE transfer_is_fraud = 1 AND cashout_is_fraud = 1
