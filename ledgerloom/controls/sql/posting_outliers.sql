WITH lines AS (
    SELECT DISTINCT id, account_id, balance, abs(balance) AS size
    FROM journal_lines
    WHERE account_id IS NOT NULL AND balance != 0
),
usual AS (
    SELECT account_id, list(size ORDER BY size)[(count(*) + 1) // 2] AS usual_size
    FROM lines
    GROUP BY account_id
    HAVING count(*) >= 20
),
norms AS (
    SELECT
        account_id,
        usual_size,
        list_sort(list(abs(size - usual_size)))[(count(*) + 1) // 2]::DECIMAL(18, 4) AS spread
    FROM lines JOIN usual USING (account_id)
    GROUP BY account_id, usual_size
)
SELECT id, account_id, balance, usual_size, spread, (size - usual_size) / spread AS score
FROM lines JOIN norms USING (account_id)
WHERE spread > 0 AND size - usual_size > 10 * spread::DECIMAL(28, 4)
