-- The ledger rows of the four statements, with their month and with blanks for null labels.
-- uses: ledger
SELECT
    * REPLACE (coalesce(category, '') AS category, coalesce(sub_category, '') AS sub_category),
    date_trunc('month', date)::DATE AS month
FROM ledger
WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
