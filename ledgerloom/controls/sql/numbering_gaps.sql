SELECT
    series,
    lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing
FROM (
    SELECT 'entry' AS series, move_id AS number FROM journal_lines
    UNION
    SELECT 'line', id FROM journal_lines
)
QUALIFY first_missing < number
