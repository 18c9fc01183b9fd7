-- uses: report_rows, load_dimension
SELECT
    year(date)::INT AS year,
    version,
    category,
    sub_category,
    sort_order,
    (sum(balance) FILTER (month(date) = 1))::DECIMAL(28, 4) AS m01,
    (sum(balance) FILTER (month(date) = 2))::DECIMAL(28, 4) AS m02,
    (sum(balance) FILTER (month(date) = 3))::DECIMAL(28, 4) AS m03,
    (sum(balance) FILTER (month(date) = 4))::DECIMAL(28, 4) AS m04,
    (sum(balance) FILTER (month(date) = 5))::DECIMAL(28, 4) AS m05,
    (sum(balance) FILTER (month(date) = 6))::DECIMAL(28, 4) AS m06,
    (sum(balance) FILTER (month(date) = 7))::DECIMAL(28, 4) AS m07,
    (sum(balance) FILTER (month(date) = 8))::DECIMAL(28, 4) AS m08,
    (sum(balance) FILTER (month(date) = 9))::DECIMAL(28, 4) AS m09,
    (sum(balance) FILTER (month(date) = 10))::DECIMAL(28, 4) AS m10,
    (sum(balance) FILTER (month(date) = 11))::DECIMAL(28, 4) AS m11,
    (sum(balance) FILTER (month(date) = 12))::DECIMAL(28, 4) AS m12,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS total
FROM report_rows
LEFT JOIN (SELECT category, min(sorting_key) AS sort_order FROM load_dimension GROUP BY category)
    USING (category)
WHERE statement = 'Compte de résultats' AND date IS NOT NULL
GROUP BY ALL
