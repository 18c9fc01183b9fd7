-- uses: labelled_lines
WITH lines AS (
    SELECT coalesce(year(date), min(year(date)) OVER ()) AS booked, account_id,
        statement = 'Compte de résultats' AS is_result, -coalesce(balance, 0) AS amount
    FROM labelled_lines
),
known AS (
    SELECT * FROM lines JOIN (SELECT unnest(range(min(booked), 2025)) AS year FROM lines) ON booked <= year
)
SELECT year::INT AS year, entry_kind, account_id, sum(amount)::DECIMAL(28, 4) AS amount
FROM (
    SELECT year, 'carry' AS entry_kind, account_id, amount FROM known WHERE NOT is_result
    UNION ALL SELECT year, 'clear', account_id, -amount FROM known WHERE is_result AND booked = year
    UNION ALL SELECT year, 'result', NULL, amount FROM known WHERE is_result AND booked = year
    UNION ALL SELECT year, 'retained', NULL, amount FROM known WHERE is_result
)
GROUP BY ALL
HAVING sum(amount) != 0
