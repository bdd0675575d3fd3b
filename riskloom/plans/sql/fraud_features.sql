SELECT id AS transaction_id, * EXCLUDE (origin, id) FROM payment_features WHERE origin = 'ledger'
