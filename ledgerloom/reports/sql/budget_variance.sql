-- uses: report_rows
WITH monthly AS (
    SELECT
        category,
        month,
        coalesce(sum(balance) FILTER (version = 'Actuals'), 0)::DECIMAL(28, 4) AS actual,
        coalesce(sum(balance) FILTER (version = 'Budget'), 0)::DECIMAL(28, 4) AS budget
    FROM report_rows
    WHERE statement = 'Compte de résultats' AND version != 'Forecast' AND date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (actual - budget)::DECIMAL(28, 4) AS variance,
    (actual - budget) / nullif(abs(budget), 0) AS variance_ratio,
    (sum(actual) OVER to_date)::DECIMAL(28, 4) AS actual_ytd,
    (sum(budget) OVER to_date)::DECIMAL(28, 4) AS budget_ytd,
    (sum(actual - budget) OVER to_date)::DECIMAL(28, 4) AS variance_ytd
FROM monthly
WINDOW to_date AS (PARTITION BY category, year(month) ORDER BY month)
