-- uses: classified_actuals
SELECT
    statement,
    category,
    date_trunc('month', date)::DATE AS month,
    row_number() OVER (
        PARTITION BY statement, category, date_trunc('month', date) ORDER BY abs(balance) DESC, id
    )::INT AS place,
    id, date, name, account_code, balance
FROM (SELECT DISTINCT * FROM classified_actuals)
WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
    AND balance IS NOT NULL
QUALIFY place <= 10
