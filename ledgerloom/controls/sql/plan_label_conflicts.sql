-- uses: combined_plans, load_dimension
WITH by_prefix AS (
    SELECT
        account_code, arg_max(statement, depth) AS statement, arg_max(category, depth) AS category
    FROM (SELECT DISTINCT account_code, unnest([2, 3, 4, 5]) AS depth FROM combined_plans)
    JOIN load_dimension ON account_number = try_cast(left(account_code, depth) AS BIGINT)
    WHERE account_code NOT LIKE '-%'
    GROUP BY account_code
)
SELECT
    version,
    account_code,
    cell.statement AS plan_statement,
    coalesce(cell.category, '') AS plan_category,
    coalesce(by_prefix.statement, '') AS actual_statement,
    coalesce(by_prefix.category, '') AS actual_category,
    count(*) AS cell_count,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount
FROM combined_plans cell
LEFT JOIN by_prefix USING (account_code)
WHERE cell.statement IS NOT NULL
    AND (plan_statement != actual_statement OR plan_category != actual_category)
GROUP BY ALL
