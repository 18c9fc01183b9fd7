-- Open amounts by age for suppliers (family 40) and customers (41), settled day by day.
-- uses: dated_lines
WITH days AS (
    SELECT
        family,
        account_id,
        DATE '2025-07-01' - date AS age,
        sum(greatest(charge, 0)) AS charged,
        sum(greatest(-charge, 0)) AS paid
    FROM (
        SELECT *, left(account_code, 2) AS family, if(family = '40', -balance, balance) AS charge
        FROM dated_lines
    )
    WHERE account_id IS NOT NULL AND family IN ('40', '41')
        AND (date IS NULL OR date < DATE '2025-07-01')
    GROUP BY ALL
),
settled AS (
    SELECT
        family,
        account_id,
        age,
        sum(charged) OVER (PARTITION BY family, account_id ORDER BY age DESC NULLS FIRST)
            - sum(paid) OVER (PARTITION BY family, account_id) AS uncovered,
        least(charged, greatest(uncovered, 0)) AS unsettled
    FROM days
)
SELECT
    family,
    account_id,
    sum(unsettled)::DECIMAL(28, 4) AS open_amount,
    sum(if(age <= 30, unsettled, 0))::DECIMAL(28, 4) AS days_1_30,
    sum(if(age BETWEEN 31 AND 60, unsettled, 0))::DECIMAL(28, 4) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, unsettled, 0))::DECIMAL(28, 4) AS days_61_90,
    sum(if(age <= 90, 0, unsettled))::DECIMAL(28, 4) AS older
FROM settled
GROUP BY family, account_id
HAVING open_amount > 0
