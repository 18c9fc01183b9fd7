SELECT
    change_id, line.id, date, line.name, account_id,
    account.name AS account_name, account.code AS account_code,
    debit, credit, balance, account.id IS NOT NULL AS account_found
FROM journal_changes line
LEFT JOIN erp_accounts account ON account.id = line.account_id
WHERE op != 'delete'
