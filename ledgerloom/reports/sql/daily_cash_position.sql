-- uses: classified_actuals
WITH days AS (
    SELECT
        category, date, sum(greatest(-balance, 0)) AS received, sum(greatest(balance, 0)) AS paid
    FROM classified_actuals
    WHERE statement = 'Trésorerie'
    GROUP BY ALL
),
calendar AS (
    SELECT
        category,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM days))::DATE
            AS day
    FROM (SELECT DISTINCT category FROM days)
),
positions AS (
    SELECT
        category,
        day,
        sum(if(date = day, received, 0))::DECIMAL(28, 4) AS inflow,
        sum(if(date = day, paid, 0))::DECIMAL(28, 4) AS outflow,
        sum(if(date > day, 0, received - paid))::DECIMAL(28, 4) AS closing_cash
    FROM calendar JOIN days USING (category)
    GROUP BY ALL
)
SELECT
    * RENAME (day AS date),
    min(closing_cash) OVER (PARTITION BY category ORDER BY day ROWS 29 PRECEDING) AS low_30_days
FROM positions
