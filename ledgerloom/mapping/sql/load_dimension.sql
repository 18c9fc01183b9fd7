SELECT
    trunc(sheet.account_number)::BIGINT AS account_number,
    nullif(statement, '') AS statement,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(description, '') AS description,
    sorting_key
FROM account_map sheet
WHERE abs(sheet.account_number) < 1e18
QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY trunc(sheet.account_number)::BIGINT)
