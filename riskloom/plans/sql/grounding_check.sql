SELECT * FROM case_reasons
