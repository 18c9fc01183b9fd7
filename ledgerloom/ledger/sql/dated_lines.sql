-- The journal with its date typed.
SELECT * REPLACE (
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
         THEN try_cast(left(date, 10) AS DATE) END AS date
)
FROM journal_lines
