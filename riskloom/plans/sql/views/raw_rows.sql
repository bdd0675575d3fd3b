SELECT COLUMNS('transaction_id|step|type|name_|is_'),
       CASE WHEN isfinite(COLUMNS('amount|_balance_')) THEN COLUMNS('amount|_balance_') END
FROM ledger_rows
