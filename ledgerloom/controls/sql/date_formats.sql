-- uses: dated_lines
SELECT
    regexp_replace(date, '[0-9]', '9', 'g') AS shape,
    count(*) AS line_count,
    count(*) FILTER (undated) AS undated_lines,
    coalesce(sum(abs(balance)) FILTER (undated), 0)::DECIMAL(28, 4) AS undated_amount,
    min(date) FILTER (undated) AS undated_example
FROM journal_lines
JOIN (SELECT DISTINCT id, date IS NULL AS undated FROM dated_lines) USING (id)
GROUP BY shape
