SELECT
    account_id,
    line.account_code AS journal_code,
    line.account_name AS journal_name,
    count(*) AS line_count,
    coalesce(sum(abs(balance)), 0)::DECIMAL(28, 4) AS gross_amount,
    account.name AS account_name,
    account.code AS account_code,
    CASE WHEN account.id IS NULL THEN 'unknown_account'
         WHEN line.account_code IS DISTINCT FROM account.code THEN 'other_code'
         WHEN line.account_name IS DISTINCT FROM account.name THEN 'other_name' END AS problem
FROM journal_lines line
LEFT JOIN erp_accounts account ON account.id = line.account_id
WHERE account_id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT id, NULL, NULL, 0, 0, name, code, 'unused'
FROM erp_accounts account
WHERE NOT EXISTS (SELECT * FROM journal_lines WHERE account_id = account.id)
