-- uses: report_rows
SELECT
    statement,
    month,
    (2 - grouping(category) - grouping(sub_category))::INT AS depth,
    category,
    sub_category,
    coalesce(sum(balance) FILTER (version = 'Actuals'), 0)::DECIMAL(28, 4) AS actual,
    coalesce(sum(balance) FILTER (version = 'Budget'), 0)::DECIMAL(28, 4) AS budget,
    coalesce(sum(balance) FILTER (version = 'Forecast'), 0)::DECIMAL(28, 4) AS forecast,
    count(*) AS row_count
FROM report_rows
GROUP BY statement, month, ROLLUP (category, sub_category)
