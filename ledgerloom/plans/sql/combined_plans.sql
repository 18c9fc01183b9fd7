-- uses: plan_cells, load_dimension
SELECT
    id, date, '00-' || version AS name, account_name, account_number::VARCHAR AS account_code,
    balance, statement, category, sub_category, description, version
FROM plan_cells
LEFT JOIN load_dimension USING (account_number)
