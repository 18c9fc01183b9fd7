-- uses: load_dimension
WITH states AS (
    SELECT account_number, NULL::DATE AS valid_from, statement, category, sub_category, description
    FROM load_dimension
    UNION ALL
    SELECT
        account_number, effective_date, nullif(statement, ''), nullif(category, ''),
        nullif(sub_category, ''), nullif(description, '')
    FROM map_edits
    WHERE account_number IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY account_number, effective_date)
),
changes AS (
    SELECT *
    FROM states
    QUALIFY [statement, category, sub_category, description] IS DISTINCT FROM
        lag([statement, category, sub_category, description])
        OVER (PARTITION BY account_number ORDER BY valid_from NULLS FIRST)
)
SELECT
    account_number,
    valid_from,
    lead(valid_from) OVER (PARTITION BY account_number ORDER BY valid_from NULLS FIRST) AS valid_to,
    statement, category, sub_category, description
FROM changes
