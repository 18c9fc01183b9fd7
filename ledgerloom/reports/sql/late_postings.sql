-- uses: labelled_lines
SELECT
    statement,
    date_trunc('month', date)::DATE AS month,
    count(*) AS line_count,
    count(*) FILTER (late) AS late_lines,
    coalesce(sum(balance) FILTER (NOT late), 0)::DECIMAL(28, 4) AS amount_at_close,
    coalesce(sum(balance) FILTER (late), 0)::DECIMAL(28, 4) AS late_amount,
    max(write_date::DATE - date)::INT AS max_delay_days
FROM (
    SELECT *, write_date >= date_trunc('month', date) + INTERVAL '1 month 10 days' AS late
    FROM labelled_lines
    WHERE date IS NOT NULL
)
GROUP BY ALL
