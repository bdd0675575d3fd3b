SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN line = '' THEN []
            WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
                [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                 FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM ledger_csv_lines
