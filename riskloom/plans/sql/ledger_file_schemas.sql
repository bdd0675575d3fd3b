SELECT file_name,
       [e FOR e IN expected IF NOT list_contains(names, e)] AS missing_columns,
       [n FOR n IN names IF NOT list_contains(expected, n)] AS unexpected_columns,
       list_has_all(names, expected) AS is_valid,
       (SELECT count(*) FROM csv_records r WHERE r.file_name = h.file_name AND NOT is_header AND line <> '') AS data_lines
FROM csv_headers h
