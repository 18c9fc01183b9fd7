-- uses: code_prefixes, dated_lines, map_history
WITH chosen AS (
    SELECT account_code, date, arg_max(COLUMNS('statement|category|description'), depth)
    FROM (SELECT DISTINCT account_code, date FROM dated_lines)
    JOIN code_prefixes USING (account_code)
    JOIN map_history ON account_number = prefix
    WHERE CASE
        WHEN date IS NULL THEN valid_from IS NULL
        ELSE coalesce(valid_from <= date, true) AND coalesce(valid_to > date, true)
    END
    GROUP BY account_code, date
)
SELECT
    line.id, line.date, line.account_code, -line.balance AS balance,
    coalesce(COLUMNS('statement|category|description'), '')
FROM dated_lines line
LEFT JOIN chosen
    ON chosen.account_code = line.account_code AND chosen.date IS NOT DISTINCT FROM line.date
