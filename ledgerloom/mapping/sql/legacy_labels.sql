-- uses: code_matches, classified_actuals
WITH damaged AS (
    SELECT
        account_code,
        depth,
        nullif(replace(COLUMNS('statement|category|description'), 'nan', ''), '')
    FROM code_matches
),
chosen AS (
    SELECT
        account_code,
        coalesce(arg_max(statement, depth), '') AS statement,
        replace(coalesce(arg_max(category, depth), ''), 'fici', 'financi') AS category,
        replace(coalesce(arg_max(sub_category, depth), ''), 'fici', 'financi') AS sub_category,
        coalesce(arg_max(description, depth), '') AS description
    FROM damaged
    GROUP BY account_code
)
SELECT
    line.id,
    line.account_code,
    coalesce(old.statement, '') AS statement,
    coalesce(old.category, '') AS category,
    coalesce(old.sub_category, '') AS sub_category,
    coalesce(old.description, '') AS description,
    coalesce(
        old.statement != line.statement OR old.category != line.category
        OR old.sub_category != line.sub_category OR old.description != line.description,
        false
    ) AS differs
FROM classified_actuals line
LEFT JOIN chosen old USING (account_code)
