WITH RECURSIVE frauds AS (
    SELECT name_orig, name_dest, amount FROM valid_rows WHERE is_fraud = 1
), links (a, b) AS (
    SELECT name_orig, name_dest FROM frauds UNION SELECT name_dest, name_orig FROM frauds
), reach (account, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, other FROM reach JOIN links ON account = a WHERE other < b
), members AS (
    SELECT account, min(other) AS ring_id FROM reach GROUP BY account
), totals AS (
    SELECT ring_id, count(*) AS ring_frauds, round(fsum(amount), 2) AS ring_amount
    FROM frauds JOIN members ON account = name_dest GROUP BY ring_id
)
SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_frauds, ring_amount
FROM members JOIN totals USING (ring_id)
