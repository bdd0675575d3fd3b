SELECT * FROM loaded_payments
