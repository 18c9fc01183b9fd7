-- uses: classified_actuals
WITH lines AS (
    SELECT category, date_trunc('month', date)::DATE AS month, balance
    FROM classified_actuals
    WHERE statement = 'Compte de résultats' AND date IS NOT NULL
),
calendar AS (
    SELECT DISTINCT
        category,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM lines))::DATE
            AS month
    FROM (SELECT DISTINCT category FROM lines)
),
monthly AS (
    SELECT category, month, coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount
    FROM calendar LEFT JOIN lines USING (category, month)
    GROUP BY ALL
)
SELECT
    *,
    lag(amount) OVER series AS previous_month,
    lag(amount, 12) OVER series AS previous_year,
    if(count(*) OVER twelve = 12, sum(amount) OVER twelve, NULL)::DECIMAL(28, 4) AS trailing_year,
    (amount - previous_year) / nullif(abs(previous_year), 0) AS yearly_growth
FROM monthly
WINDOW
    series AS (PARTITION BY category ORDER BY month),
    twelve AS (PARTITION BY category ORDER BY month ROWS 11 PRECEDING)
