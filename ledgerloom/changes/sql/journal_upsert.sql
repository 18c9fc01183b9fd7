WITH deciding AS (
    SELECT *
    FROM journal_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT * FROM journal_lines WHERE id NOT IN (SELECT id FROM deciding)
UNION ALL
SELECT
    line.id, date, line.name, account_id, account.name, account.code,
    debit, credit, balance, move_id, changed_at
FROM deciding line
LEFT JOIN erp_accounts account ON account.id = line.account_id
WHERE op != 'delete'
