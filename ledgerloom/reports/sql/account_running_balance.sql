-- uses: dated_lines
SELECT
    id, account_id, date, balance,
    coalesce(sum(balance) OVER through, 0)::DECIMAL(28, 4) AS running_balance
FROM dated_lines
WINDOW through AS (PARTITION BY account_id ORDER BY date NULLS FIRST, id)
