SELECT request_id, problems = [] AS accepted, problems, IF(accepted, transaction_ref, NULL) AS transaction_ref,
       IF(accepted, type, NULL) AS type, IF(accepted, amount, NULL) AS amount
FROM checked_requests
