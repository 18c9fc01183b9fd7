-- uses: report_rows
WITH RECURSIVE cash AS (
    SELECT category, version, date, month, -coalesce(balance, 0) AS amount
    FROM report_rows
    WHERE statement = 'Trésorerie' AND version != 'Budget'
),
flows AS (
    SELECT category, month, sum(amount) AS flow FROM cash WHERE version = 'Forecast' GROUP BY ALL
),
months (category, month, opening, flow, interest, closing) AS (
    SELECT
        category, DATE '2025-06-01', 0::DECIMAL(28, 4), 0::DECIMAL(28, 4), 0::DECIMAL(28, 4),
        sum(if(version = 'Forecast' OR date >= DATE '2025-07-01', 0, amount))::DECIMAL(28, 4)
    FROM cash
    GROUP BY category
    UNION ALL
    SELECT category, month, held, coalesce(flow, 0), cents, held + coalesce(flow, 0) + cents
    FROM (
        SELECT
            category,
            (month + INTERVAL 1 MONTH)::DATE AS month,
            closing AS held,
            closing * if(closing < 0, 0.005, 0.001) AS earned,
            if(abs(earned) % 0.02 = 0.005, trunc(earned, 2), round(earned, 2)) AS cents
        FROM months
        WHERE months.month < (SELECT max(month) FROM flows)
    )
    LEFT JOIN flows USING (category, month)
)
SELECT *, closing < 0 AS overdrawn FROM months WHERE month >= DATE '2025-07-01'
