-- uses: code_matches, load_dimension
WITH sources AS (
    SELECT
        account_code,
        arg_max(account_number, depth) FILTER (statement IS NOT NULL) AS statement_from,
        arg_max(account_number, depth) FILTER (category IS NOT NULL) AS category_from,
        arg_max(account_number, depth) FILTER (sub_category IS NOT NULL) AS sub_category_from,
        arg_max(account_number, depth) FILTER (description IS NOT NULL) AS description_from
    FROM code_matches
    GROUP BY account_code
),
planned AS (
    SELECT account_number FROM budget_sheet UNION ALL SELECT account_number FROM forecast_sheet
)
SELECT
    known.account_number,
    count(line.id) AS matched_lines,
    count(*) FILTER (statement_from = known.account_number) AS statement_lines,
    count(*) FILTER (category_from = known.account_number) AS category_lines,
    count(*) FILTER (sub_category_from = known.account_number) AS sub_category_lines,
    count(*) FILTER (description_from = known.account_number) AS description_lines,
    (SELECT count(*) FROM planned WHERE planned.account_number = known.account_number) AS plan_rows
FROM load_dimension known
LEFT JOIN (SELECT DISTINCT account_code, account_number FROM code_matches) found
    ON found.account_number = known.account_number
LEFT JOIN sources ON sources.account_code = found.account_code
LEFT JOIN journal_lines line ON line.account_code = found.account_code
GROUP BY known.account_number
