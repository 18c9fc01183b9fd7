-- Classified actuals with their entry and time of writing. arg_max passes over null labels.
-- uses: dated_lines, code_matches
SELECT
    line.* REPLACE (-balance AS balance),
    coalesce(COLUMNS('statement|category|description'), ''),
    'Actuals' AS version
FROM dated_lines line
LEFT JOIN (
    SELECT account_code, arg_max(COLUMNS('statement|category|description'), depth)
    FROM code_matches
    GROUP BY account_code
) USING (account_code)
