-- uses: dated_lines
WITH lines AS (
    SELECT DISTINCT id, move_id, account_id, date, balance, trim(lower(name), ' ') AS wording
    FROM dated_lines
    WHERE balance != 0 AND trim(name, ' ') != ''
)
SELECT
    line.id, line.account_id, line.date, line.balance,
    min(twin.id) AS original_id, count(*) AS twin_count
FROM lines line
JOIN lines twin USING (account_id, balance, wording)
WHERE twin.move_id < line.move_id AND abs(twin.date - line.date) <= 3
GROUP BY ALL
