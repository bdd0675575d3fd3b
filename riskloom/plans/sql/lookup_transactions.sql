WITH asked AS (
    SELECT request_id, trim(replace(upper(doc ->> '$.transaction_id'), 'TX-', ''), ' ') AS digits,
           IF(regexp_full_match(digits, '[0-9]+'), try_cast(digits AS BIGINT), NULL) AS id
    FROM request_objects WHERE json_type(doc, '$.transaction_id') = 'VARCHAR'
)
SELECT request_id, IF(id IS NULL, 'bad_id', IF(v.transaction_id IS NULL, 'not_found', 'found')) AS status,
       id AS transaction_id, printf('TX-%07d', id) AS transaction_ref, step, type, amount, is_fraud
FROM asked LEFT JOIN valid_rows v ON v.transaction_id = id
