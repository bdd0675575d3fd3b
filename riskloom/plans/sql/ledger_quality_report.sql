WITH counts AS (
    SELECT count(*) AS n, count(*) FILTER (is_fraud = 0) AS legitimate, count(*) FILTER (is_fraud = 1) AS fraud,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (transaction_id) FROM raw_rows)) AS repeats,
           count(*) FILTER (amount = 0) AS zeros,
           count(*) - count(*) FILTER (step BETWEEN 1 AND 744) AS bad_steps
    FROM raw_rows
), missing AS (
    SELECT count(*) - count(COLUMNS('^(step|type|amount|name_.*|.*_balance_.*|is_.*)$')) AS '\1' FROM raw_rows
), negative AS (
    SELECT count(CASE WHEN COLUMNS('^(amount|.*_balance_.*)$') < 0 THEN 1 END) AS 'negative_\1' FROM raw_rows
)
SELECT 'shape' AS section, 'rows' AS metric, n::DOUBLE AS value FROM counts
UNION ALL SELECT 'missing', name, value FROM (UNPIVOT missing ON COLUMNS(*))
UNION ALL SELECT 'duplicates', 'duplicate_rows', repeats FROM counts
UNION ALL SELECT 'duplicates', 'duplicate_pct', round(1e6 * repeats / greatest(n, 1)) / 1e4 FROM counts
UNION ALL SELECT 'classes', 'legitimate', legitimate FROM counts
UNION ALL SELECT 'classes', 'fraud', fraud FROM counts
UNION ALL SELECT 'classes', 'fraud_pct', round(1e6 * fraud / greatest(fraud + legitimate, 1)) / 1e4 FROM counts
UNION ALL SELECT 'classes', 'imbalance_ratio', greatest(fraud, legitimate) / nullif(least(fraud, legitimate), 0) FROM counts
UNION ALL SELECT 'impossible', name, value FROM (UNPIVOT negative ON COLUMNS(*))
UNION ALL SELECT 'impossible', 'zero_amount', zeros FROM counts
UNION ALL SELECT 'impossible', 'step_out_of_range', bad_steps FROM counts
