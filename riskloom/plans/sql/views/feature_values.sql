UNPIVOT payment_features ON COLUMNS(* EXCLUDE (origin, id, is_fraud)) INTO NAME feature VALUE value
