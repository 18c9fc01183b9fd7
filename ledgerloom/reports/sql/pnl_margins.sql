-- uses: ledger
SELECT
    version,
    date_trunc('quarter', date)::DATE AS quarter,
    coalesce(sum(if(ltrim(account_code, '0') LIKE '7%', balance, 0)), 0)::DECIMAL(28, 4) AS revenue,
    coalesce(sum(if(ltrim(account_code, '0') LIKE '7%', 0, -balance)), 0)::DECIMAL(28, 4) AS costs,
    (revenue - costs)::DECIMAL(28, 4) AS net_result,
    net_result / nullif(revenue, 0) AS margin
FROM ledger
WHERE statement = 'Compte de résultats'
GROUP BY version, quarter
