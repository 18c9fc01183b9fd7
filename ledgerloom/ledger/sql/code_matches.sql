-- The mapping rows that each account code finds.
-- uses: code_prefixes, load_dimension
SELECT account_code, depth, account_number, statement, category, sub_category, description
FROM code_prefixes
JOIN load_dimension ON account_number = prefix
