-- uses: plan_cells, load_dimension
WITH dropped AS (
    SELECT
        version,
        cell.account_number,
        CASE WHEN cell.account_number IS NULL THEN 'no_number'
             WHEN known.account_number IS NULL THEN 'no_match' ELSE 'no_statement' END AS reason,
        count(*) // count(DISTINCT date) AS sheet_rows,
        coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount
    FROM plan_cells cell
    LEFT JOIN load_dimension known ON known.account_number = cell.account_number
    WHERE known.statement IS NULL
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT max(known.account_number)
        FROM load_dimension known
        WHERE known.statement IS NOT NULL
            AND known.account_number BETWEEN 0 AND dropped.account_number - 1
            AND starts_with(dropped.account_number::VARCHAR, known.account_number::VARCHAR)
    ) AS suggested_number
FROM dropped
