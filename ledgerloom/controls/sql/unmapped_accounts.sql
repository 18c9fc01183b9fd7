-- uses: classified_actuals
SELECT
    account_code,
    CASE WHEN account_code IS NULL THEN 'no_code'
         WHEN NOT regexp_full_match(left(account_code, 5), '[0-9]+') THEN 'bad_code'
         WHEN statement = '' THEN 'no_statement'
         ELSE 'other_statement' END AS reason,
    statement,
    count(*) AS line_count,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount,
    coalesce(sum(abs(balance)), 0)::DECIMAL(28, 4) AS gross_amount,
    min(date) AS first_date,
    max(date) AS last_date
FROM classified_actuals
WHERE statement NOT IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
GROUP BY ALL
