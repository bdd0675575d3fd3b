SELECT * EXCLUDE (block) FROM weighted_terms WHERE block = 'char'
