-- uses: dated_lines, load_dimension
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY id) AS copy_no FROM dated_lines
),
numbers AS (
    SELECT
        coalesce(abs(account_number) < 1e18, false) AS usable,
        row_number() OVER (PARTITION BY trunc(account_number) + 0) AS copy_no
    FROM account_map
),
checks (rule_name, failed) AS (
    SELECT 'map_bad_number', NOT usable FROM numbers
    UNION ALL SELECT 'map_repeated_number', usable AND copy_no > 1 FROM numbers
    UNION ALL SELECT 'journal_repeated_id', copy_no > 1 FROM lines
    UNION ALL SELECT 'journal_bad_date', date IS NULL FROM lines
    UNION ALL SELECT 'journal_no_code', account_code IS NULL FROM lines
    UNION ALL
    SELECT 'journal_bad_code', NOT regexp_full_match(left(account_code, 5), '[0-9]+') FROM lines
    UNION ALL SELECT 'journal_no_balance', balance IS NULL FROM lines
    UNION ALL
    SELECT
        'journal_balance_mismatch',
        balance != coalesce(debit, 0)::DECIMAL(28, 4) - coalesce(credit, 0)
    FROM lines
    UNION ALL
    SELECT 'budget_unknown_number', known.account_number IS NULL
    FROM budget_sheet LEFT JOIN load_dimension known USING (account_number)
    UNION ALL
    SELECT 'forecast_unknown_number', known.account_number IS NULL
    FROM forecast_sheet LEFT JOIN load_dimension known USING (account_number)
)
SELECT
    rules.rule_name,
    count(checks.rule_name) AS checked_rows,
    count(*) FILTER (failed) AS failed_rows
FROM unnest([
    'map_bad_number', 'map_repeated_number', 'journal_repeated_id', 'journal_bad_date',
    'journal_no_code', 'journal_bad_code', 'journal_no_balance', 'journal_balance_mismatch',
    'budget_unknown_number', 'forecast_unknown_number'
]) rules (rule_name)
LEFT JOIN checks ON checks.rule_name = rules.rule_name
GROUP BY ALL
