-- uses: ledger
SELECT
    label,
    spelling,
    count(*) AS row_count,
    coalesce(sum(abs(balance)), 0)::DECIMAL(28, 4) AS gross_amount,
    first(spelling) OVER (
        PARTITION BY label, lower(strip_accents(trim(spelling, ' ')))
        ORDER BY count(*) DESC, spelling
    ) AS usual_spelling
FROM ledger UNPIVOT (spelling FOR label IN (statement, category, sub_category))
WHERE trim(spelling, ' ') != ''
GROUP BY label, spelling
QUALIFY spelling != usual_spelling
