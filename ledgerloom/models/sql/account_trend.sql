-- uses: classified_actuals
WITH monthly AS (
    SELECT account_id, datediff('month', date, DATE '2025-07-01') AS ago, sum(balance) AS amount
    FROM classified_actuals
    WHERE statement = 'Compte de résultats' AND account_id IS NOT NULL AND date < DATE '2025-07-01'
    GROUP BY ALL
),
series AS (
    SELECT account_id, months - ago AS month_no, coalesce(amount, 0)::DOUBLE AS amount
    FROM (
        SELECT account_id, max(ago) AS months, unnest(generate_series(1, max(ago))) AS ago
        FROM monthly
        GROUP BY account_id
    )
    LEFT JOIN monthly USING (account_id, ago)
)
SELECT
    account_id,
    count(*)::INT AS month_count,
    regr_slope(amount, month_no) AS slope,
    regr_intercept(amount, month_no) AS intercept,
    intercept + slope * month_count AS next_month
FROM series
GROUP BY account_id
HAVING month_count >= 6
