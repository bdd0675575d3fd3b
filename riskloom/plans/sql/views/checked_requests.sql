WITH numbers AS (
    SELECT *, [CASE WHEN json_type(doc, '$.' || k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string(doc, '$.' || k) AS DOUBLE) END
               FOR k IN ['amount', 'old_balance_orig', 'new_balance_orig', 'old_balance_dest', 'new_balance_dest']] AS n
    FROM request_objects
)
SELECT request_id, doc ->> '$.transaction_id' AS transaction_ref, doc ->> '$.type' AS type, n[1] AS amount,
       n[2] AS old_balance_orig, n[3] AS new_balance_orig, n[4] AS old_balance_dest, n[5] AS new_balance_dest,
       CASE WHEN doc IS NULL THEN ['body'] ELSE [p FOR p IN [
           IF(coalesce(json_type(doc, '$.transaction_id'), 'NULL') = 'NULL'
              OR json_type(doc, '$.transaction_id') = 'VARCHAR' AND length(transaction_ref) <= 64, NULL, 'transaction_id'),
           IF(type IN ('TRANSFER', 'CASH_OUT', 'PAYMENT', 'CASH_IN', 'DEBIT'), NULL, 'type'),
           IF(n[1] > 0 AND isfinite(n[1]), NULL, 'amount'),
           IF(n[2] >= 0 AND isfinite(n[2]), NULL, 'old_balance_orig'),
           IF(n[3] >= 0 AND isfinite(n[3]), NULL, 'new_balance_orig'),
           IF(n[4] >= 0 AND isfinite(n[4]), NULL, 'old_balance_dest'),
           IF(n[5] >= 0 AND isfinite(n[5]), NULL, 'new_balance_dest')
       ] IF p IS NOT NULL] END AS problems
FROM numbers
