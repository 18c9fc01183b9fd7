-- uses: classified_actuals
WITH lines AS (
    SELECT category, date_trunc('month', date)::DATE AS booked, coalesce(balance, 0) AS amount
    FROM classified_actuals
    WHERE statement = 'Dette cumulée'
),
calendar AS (
    SELECT
        category,
        unnest(
            (SELECT generate_series(min(booked), max(booked), INTERVAL 1 MONTH) FROM lines)
        )::DATE AS month
    FROM (SELECT DISTINCT category FROM lines)
)
SELECT
    category,
    month,
    sum(if(booked >= month, 0, amount))::DECIMAL(28, 4) AS opening,
    sum(if(booked = month AND amount > 0, amount, 0))::DECIMAL(28, 4) AS borrowed,
    sum(if(booked = month AND amount < 0, -amount, 0))::DECIMAL(28, 4) AS repaid,
    sum(if(booked > month, 0, amount))::DECIMAL(28, 4) AS closing
FROM calendar JOIN lines USING (category)
GROUP BY ALL
