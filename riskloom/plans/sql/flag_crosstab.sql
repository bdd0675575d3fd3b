WITH pairs AS (
    SELECT is_flagged_fraud::VARCHAR AS flag, is_fraud::VARCHAR AS label
    FROM ledger_rows WHERE is_flagged_fraud IS NOT NULL AND is_fraud IS NOT NULL
)
SELECT flagged, fraud,
       (SELECT count(*) FROM pairs WHERE flagged IN (flag, 'total') AND fraud IN (label, 'total')) AS transactions
FROM (SELECT DISTINCT unnest([flag, 'total']) AS flagged FROM pairs),
     (SELECT DISTINCT unnest([label, 'total']) AS fraud FROM pairs)
