-- Points are counted in whole ten-thousandths, so that no division rounds.
WITH lines AS (
    SELECT *, (sum(abs(balance)) OVER (ORDER BY id))::DECIMAL(28, 4) AS cumulative_amount
    FROM (SELECT DISTINCT id, account_code, balance FROM journal_lines WHERE balance != 0)
)
SELECT
    *,
    (
        ((cumulative_amount + 12500) * 10000)::HUGEINT // 250000000
        - ((cumulative_amount - abs(balance) + 12500) * 10000)::HUGEINT // 250000000
    )::BIGINT AS hits
FROM lines
WHERE hits > 0
