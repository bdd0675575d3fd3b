SELECT count(*) AS input_rows,
       count(*) FILTER (outcome = 'unknown_label') AS unknown_label_rows,
       count(*) FILTER (outcome = 'empty') AS empty_rows,
       count(*) FILTER (outcome = 'conflicting_label') AS conflicting_label_rows,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
       count(*) FILTER (outcome = 'test_leak') AS test_leak_rows,
       count(*) FILTER (outcome = 'kept') AS output_rows
FROM audited_prompts
