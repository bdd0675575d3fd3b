WITH texts AS (
    SELECT column_name, value, count(*) AS n
    FROM raw_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (type, name_orig, name_dest)) GROUP BY ALL
), numbers AS (
    SELECT column_name, value::DOUBLE AS value
    FROM raw_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('step|amount|_balance_|is_')))
)
SELECT column_name, sum(IF(value IS NULL, n, 0))::BIGINT AS missing_count,
       round(1e6 * missing_count / sum(n)) / 1e4 AS missing_pct, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM texts GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(*) - count(value) AS missing_count, round(1e6 * missing_count / count(*)) / 1e4 AS missing_pct,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM numbers GROUP BY column_name
