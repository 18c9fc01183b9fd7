-- uses: report_rows
WITH years AS (
    SELECT
        statement,
        category,
        year(date)::INT AS year,
        sum(balance) FILTER (version = 'Actuals' AND date < DATE '2025-07-01') AS actual,
        sum(balance) FILTER (version = 'Forecast' AND date >= DATE '2025-07-01') AS forecast,
        sum(balance) FILTER (version = 'Budget') AS planned
    FROM report_rows
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT
    statement,
    category,
    year,
    coalesce(actual, 0)::DECIMAL(28, 4) AS actual_to_date,
    coalesce(forecast, 0)::DECIMAL(28, 4) AS forecast_remaining,
    (actual_to_date + forecast_remaining)::DECIMAL(28, 4) AS outlook,
    coalesce(planned, 0)::DECIMAL(28, 4) AS budget,
    (outlook - budget)::DECIMAL(28, 4) AS gap
FROM years
