WITH appearances AS (
    SELECT role, name, is_fraud, count(*) OVER (PARTITION BY role, name) AS uses
    FROM ledger_rows UNPIVOT (name FOR role IN (name_orig AS 'origin', name_dest AS 'destination'))
)
SELECT role, is_fraud, count(DISTINCT name) AS accounts, count(DISTINCT name) FILTER (uses > 1) AS reused_accounts,
       100 * reused_accounts / accounts AS reused_pct
FROM appearances WHERE is_fraud IN (0, 1) GROUP BY role, is_fraud
