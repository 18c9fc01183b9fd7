-- The rows of all six reporting tables, in the columns that their control totals need.
-- uses: ledger
SELECT 'accounts' AS table_name, name, '' AS version, '' AS category FROM account_templates
UNION ALL BY NAME
SELECT 'ledger' AS table_name, name, version, category, date, balance FROM ledger
UNION ALL BY NAME
SELECT table_name, name, version, category, date, balance
FROM ledger
JOIN (
    VALUES
        ('profit_and_loss', 'Compte de résultats'),
        ('cash_flow', 'Trésorerie'),
        ('cumulative_debt', 'Dette cumulée'),
        ('balance_sheet', 'Bilan')
) routes (table_name, statement) USING (statement)
