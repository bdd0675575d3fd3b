SELECT * FROM valid_rows
