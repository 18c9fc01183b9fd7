-- The journal after all changes, dated, labelled and negated.
-- uses: journal_upsert, load_dimension
WITH labels AS (
    SELECT
        account_code, arg_max(statement, depth) AS statement, arg_max(category, depth) AS category
    FROM (SELECT DISTINCT account_code, unnest([2, 3, 4, 5]) AS depth FROM journal_upsert)
    JOIN load_dimension ON account_number = try_cast(left(account_code, depth) AS BIGINT)
    WHERE regexp_full_match(left(account_code, 5), '[0-9]+')
    GROUP BY account_code
)
SELECT
    id,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
         THEN try_cast(left(date, 10) AS DATE) END AS date,
    account_code,
    coalesce(statement, '') AS statement,
    coalesce(category, '') AS category,
    -balance AS balance
FROM journal_upsert
LEFT JOIN labels USING (account_code)
