WITH scaled AS (
    SELECT is_fraud, amount, log10(max(amount) OVER ()) / 59 AS width FROM fraud_bearing_rows WHERE amount >= 1
), binned AS (
    SELECT is_fraud, width, least(floor(log10(amount) / width) + 1, 59)::INTEGER AS bin, count(*) AS transactions
    FROM scaled WHERE width > 0 GROUP BY ALL
)
SELECT is_fraud, bin, (bin - 1) * width AS lower_log10, transactions,
       transactions / width / sum(transactions) OVER (PARTITION BY is_fraud) AS density
FROM binned
