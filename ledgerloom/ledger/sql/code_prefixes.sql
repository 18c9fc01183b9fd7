-- The four numbers under which each usable account code is looked up.
SELECT account_code, depth, try_cast(left(account_code, depth) AS BIGINT) AS prefix
FROM (
    SELECT account_code, unnest([2, 3, 4, 5]) AS depth
    FROM (SELECT DISTINCT account_code FROM journal_lines)
    WHERE regexp_full_match(left(account_code, 5), '[0-9]+')
)
