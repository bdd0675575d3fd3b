WITH sides AS (
    SELECT coalesce(type, '(missing)') AS kind, left(name, 1) AS letter, role
    FROM ledger_rows UNPIVOT (name FOR role IN (name_orig, name_dest)) WHERE name <> ''
)
SELECT coalesce(kind, 'All') AS type, coalesce(letter, 'All') AS prefix,
       count(*) FILTER (role = 'name_orig') AS sender_rows, count(*) FILTER (role = 'name_dest') AS recipient_rows
FROM sides GROUP BY CUBE (kind, letter) HAVING count(*) > 0
