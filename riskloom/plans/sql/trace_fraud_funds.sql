WITH RECURSIVE transfers AS (
    SELECT * FROM valid_rows WHERE type = 'TRANSFER'
), arrivals (account, arrived, hops) USING KEY (account, arrived) AS (
    SELECT DISTINCT name_dest, step, 1 FROM transfers WHERE is_fraud = 1
    UNION ALL
    SELECT DISTINCT t.name_dest, t.step, a.hops + 1
    FROM arrivals a JOIN transfers t ON t.name_orig = a.account AND t.step >= a.arrived
    ANTI JOIN recurring.arrivals known ON known.account = t.name_dest AND known.arrived = t.step
)
SELECT account, min(hops) AS hops, min(arrived) AS first_step FROM arrivals GROUP BY account
