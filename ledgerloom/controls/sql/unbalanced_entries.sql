-- uses: dated_lines
SELECT *
FROM (
    SELECT
        move_id,
        count(*) AS line_count,
        coalesce(sum(COLUMNS('debit|credit|balance')), 0)::DECIMAL(28, 4),
        min(date) AS first_date
    FROM (SELECT DISTINCT * FROM dated_lines)
    GROUP BY move_id
)
WHERE balance != 0 OR debit != credit
