-- uses: report_rows
WITH monthly AS (
    SELECT version, category, month, sum(balance) AS amount
    FROM report_rows
    WHERE statement = 'Compte de résultats' AND date < DATE '2025-07-01' AND balance IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT version, category, coalesce(booked, 0) AS actual, amount - coalesce(booked, 0) AS miss
    FROM monthly
    LEFT JOIN (SELECT category, month, amount AS booked FROM monthly WHERE version = 'Actuals')
        USING (category, month)
    WHERE version != 'Actuals'
)
SELECT
    version,
    category,
    count(*)::INT AS month_count,
    sum(miss)::DECIMAL(28, 4) AS bias,
    sum(abs(miss))::DECIMAL(28, 4) AS absolute_error,
    sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS error_ratio
FROM scored
GROUP BY ALL
