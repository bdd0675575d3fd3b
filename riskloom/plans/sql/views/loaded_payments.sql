WITH bound AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS transaction_id, file_name, line_no,
           len(fields) = len(names) AS fits,
           [nullif(fields[list_position(names, e)], '') FOR e IN expected] AS t
    FROM csv_records JOIN csv_headers USING (file_name)
    WHERE list_has_all(names, expected) AND NOT is_header AND line <> ''
), checked AS (
    SELECT *, CASE WHEN fits
        AND list_bool_and([x IS NULL OR (regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INTEGER) IS NOT NULL)
                           FOR x IN [t[1], t[10], t[11]]])
        AND list_bool_and([x IS NULL OR (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                         AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))
                           FOR x IN [t[3], t[5], t[6], t[8], t[9]]])
        THEN t END AS v
    FROM bound
)
SELECT transaction_id, file_name, line_no, v[1]::INTEGER AS step, v[2] AS type, v[3]::DOUBLE AS amount,
       v[4] AS name_orig, v[5]::DOUBLE AS old_balance_orig, v[6]::DOUBLE AS new_balance_orig,
       v[7] AS name_dest, v[8]::DOUBLE AS old_balance_dest, v[9]::DOUBLE AS new_balance_dest,
       v[10]::INTEGER AS is_fraud, v[11]::INTEGER AS is_flagged_fraud,
       CASE WHEN v IS NULL THEN 'malformed' WHEN v[3]::DOUBLE = 0 THEN 'zero_amount' END AS reason
FROM checked
