-- uses: classified_actuals
WITH costs AS (
    SELECT year(date)::INT AS year, account_id, (-sum(balance))::DECIMAL(28, 4) AS cost
    FROM classified_actuals
    WHERE statement = 'Compte de résultats' AND date IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranking AS place,
    sum(cost) OVER ranking / sum(cost) OVER (PARTITION BY year) AS cumulative_share,
    5 * (sum(cost) OVER ranking - cost) < 4 * sum(cost) OVER (PARTITION BY year) AS is_major
FROM costs
WHERE cost > 0
WINDOW ranking AS (PARTITION BY year ORDER BY cost DESC, account_id)
