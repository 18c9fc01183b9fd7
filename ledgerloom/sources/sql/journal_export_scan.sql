-- uses: journal_export_texts
SELECT * REPLACE (
    try_cast(id AS BIGINT) AS id,
    try_cast(account_id AS BIGINT) AS account_id,
    try_cast(debit AS DECIMAL(18, 4)) AS debit,
    try_cast(credit AS DECIMAL(18, 4)) AS credit,
    try_cast(balance AS DECIMAL(18, 4)) AS balance
)
FROM journal_export_texts line
WHERE regexp_full_match(line.id, '[0-9]{1,18}')
    AND regexp_full_match(coalesce(line.account_id, '0'), '[0-9]{1,18}')
    AND list_bool_and([
        regexp_full_match(coalesce(amount, '0'), '-?[0-9]{1,14}(\.[0-9]{1,4})?')
        FOR amount IN [line.debit, line.credit, line.balance]
    ])
