-- uses: classified_actuals
WITH months AS (
    SELECT
        category, sub_category, date_trunc('month', date)::DATE AS booked,
        coalesce(sum(balance), 0) AS amount
    FROM classified_actuals
    WHERE statement = 'Bilan'
    GROUP BY ALL
),
calendar AS (
    SELECT
        *,
        unnest((SELECT generate_series(min(booked), max(booked), INTERVAL 1 MONTH) FROM months))
            AS month
    FROM (SELECT DISTINCT category, sub_category FROM months)
)
SELECT
    category,
    sub_category,
    last_day(month) AS month_end,
    sum(if(booked = month, amount, 0))::DECIMAL(28, 4) AS movement,
    sum(if(booked > month, 0, amount))::DECIMAL(28, 4) AS closing
FROM calendar JOIN months USING (category, sub_category)
GROUP BY ALL
