SELECT type, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud,
       round(1e6 * fraud / transactions) / 1e4 AS fraud_rate_pct,
       round(1e4 * transactions / sum(transactions) OVER ()) / 100 AS share_of_transactions_pct,
       round(1e4 * fraud / nullif(sum(fraud) OVER (), 0)) / 100 AS share_of_fraud_pct
FROM ledger_rows WHERE type IS NOT NULL AND is_fraud IN (0, 1) GROUP BY type
