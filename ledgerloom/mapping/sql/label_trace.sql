-- uses: code_matches
SELECT *
FROM (SELECT account_code, count(*) AS line_count FROM journal_lines GROUP BY account_code)
JOIN code_matches USING (account_code)
