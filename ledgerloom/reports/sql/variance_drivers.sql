-- uses: report_rows
WITH compared AS (
    SELECT *
    FROM report_rows
    WHERE statement = 'Compte de résultats' AND version != 'Forecast' AND date IS NOT NULL
    QUALIFY count(DISTINCT version) OVER (PARTITION BY month) = 2
),
gaps AS (
    SELECT
        month, category, sub_category,
        sum(if(version = 'Actuals', balance, -balance))::DECIMAL(28, 4) AS variance
    FROM compared
    GROUP BY ALL
)
SELECT
    month,
    row_number() OVER (
        PARTITION BY month ORDER BY abs(variance) DESC, category, sub_category
    )::INT AS place,
    category,
    sub_category,
    variance,
    abs(variance) / sum(abs(variance)) OVER (PARTITION BY month) AS share
FROM gaps
WHERE variance != 0
QUALIFY place <= 5
