-- uses: report_rows
SELECT
    statement,
    category,
    month,
    (sum(balance) FILTER (version = 'Actuals'))::DECIMAL(28, 4) AS actual,
    (sum(balance) FILTER (version = 'Forecast'))::DECIMAL(28, 4) AS forecast,
    sum(balance)::DECIMAL(28, 4) AS shown_amount,
    max(date) FILTER (version = 'Actuals') AS last_actual_date
FROM report_rows
WHERE version IN ('Actuals', 'Forecast') AND date IS NOT NULL AND balance IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT version) = 2
