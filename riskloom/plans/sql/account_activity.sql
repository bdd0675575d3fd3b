WITH busiest AS (SELECT name_dest AS account FROM valid_rows GROUP BY name_dest ORDER BY count(*) DESC, name_dest LIMIT 1)
SELECT transaction_id, IF(name_orig = account, 'sent', 'received') AS direction,
       * EXCLUDE (transaction_id, is_flagged_fraud, account)
FROM valid_rows JOIN busiest ON account IN (name_orig, name_dest)
