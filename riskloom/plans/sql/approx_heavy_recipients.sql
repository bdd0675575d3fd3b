SELECT name_dest, count(*) AS received, (sum(received) OVER ())::BIGINT AS total_rows
FROM valid_rows GROUP BY name_dest QUALIFY 500 * received >= total_rows
