-- uses: classified_actuals, combined_plans
SELECT
    version,
    CASE WHEN statement IS NULL THEN 'dropped'
         WHEN statement = 'Compte de résultats' THEN 'profit_and_loss'
         WHEN statement = 'Trésorerie' THEN 'cash_flow'
         WHEN statement = 'Dette cumulée' THEN 'cumulative_debt'
         WHEN statement = 'Bilan' THEN 'balance_sheet'
         ELSE 'ledger_only' END AS destination,
    count(*) AS row_count,
    count(*) - count(balance) AS blank_rows,
    coalesce(sum(if(version = 'Actuals', -balance, balance)), 0)::DECIMAL(28, 4) AS source_amount,
    coalesce(sum(balance) FILTER (statement IS NOT NULL), 0)::DECIMAL(28, 4) AS ledger_amount
FROM (
    SELECT version, statement, balance FROM classified_actuals
    UNION ALL
    SELECT version, statement, balance FROM combined_plans
)
GROUP BY ALL
