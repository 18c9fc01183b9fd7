-- round() takes halves away from zero; a half that follows an even cent is cut off instead.
-- uses: combined_plans
SELECT
    version, id, account_code, date, statement,
    rounded::DECIMAL(19, 4) AS balance,
    (rounded - original)::DECIMAL(18, 4) AS rounding
FROM (
    SELECT
        * RENAME (balance AS original),
        CASE WHEN abs(balance) % 0.02 = 0.005 THEN trunc(balance, 2)
             ELSE round(balance::DECIMAL(19, 4), 2) END AS rounded
    FROM combined_plans
)
