-- uses: code_prefixes, classified_actuals, map_history
WITH latest AS (
    SELECT
        account_code, arg_max(statement, depth) AS statement, arg_max(category, depth) AS category
    FROM code_prefixes
    JOIN map_history ON account_number = prefix AND valid_to IS NULL
    GROUP BY account_code
)
SELECT
    year(line.date)::INT AS year,
    line.statement AS old_statement,
    line.category AS old_category,
    coalesce(latest.statement, '') AS new_statement,
    coalesce(latest.category, '') AS new_category,
    count(*) AS line_count,
    count(DISTINCT account_code) AS code_count,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount
FROM classified_actuals line
LEFT JOIN latest USING (account_code)
WHERE old_statement != new_statement OR old_category != new_category
GROUP BY ALL
