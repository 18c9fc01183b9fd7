-- uses: dated_lines
WITH monthly AS (
    SELECT
        account_id,
        date_trunc('month', date)::DATE AS month,
        count(*) AS line_count,
        coalesce(sum(COLUMNS('debit|credit|balance')), 0)::DECIMAL(28, 4)
    FROM dated_lines
    GROUP BY ALL
)
SELECT
    account_id,
    month,
    line_count,
    coalesce(sum(balance) OVER earlier, 0)::DECIMAL(28, 4) AS opening,
    debit,
    credit,
    balance AS movement,
    (opening + balance)::DECIMAL(28, 4) AS closing
FROM monthly
WINDOW earlier AS (
    PARTITION BY account_id ORDER BY month NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
