-- The exported journal lines, named by their header but still text.
-- uses: export_rows
SELECT
    export_id,
    row_no,
    cells[list_position(header, 'id')] AS id,
    cells[list_position(header, 'date')] AS date,
    cells[list_position(header, 'name')] AS name,
    cells[list_position(header, 'account_id.id')] AS account_id,
    cells[list_position(header, 'account_id.name')] AS account_name,
    cells[list_position(header, 'account_id.code')] AS account_code,
    cells[list_position(header, 'debit')] AS debit,
    cells[list_position(header, 'credit')] AS credit,
    cells[list_position(header, 'balance')] AS balance
FROM export_rows
WHERE model = 'account.move.line' AND list_bool_and([
    len([found FOR found IN header IF found = field]) = 1
    FOR field IN [
        'id', 'date', 'name', 'account_id.id', 'account_id.name', 'account_id.code',
        'debit', 'credit', 'balance'
    ]
])
