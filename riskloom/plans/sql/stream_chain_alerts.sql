SELECT transaction_id, step, amount, count(*) AS cashouts, min(cashout_id) AS first_cashout_id,
       bool_or(linked) AS account_linked
FROM chain_pairs GROUP BY ALL
