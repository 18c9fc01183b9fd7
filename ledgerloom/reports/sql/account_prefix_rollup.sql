-- uses: dated_lines, code_prefixes, load_dimension
SELECT
    depth,
    prefix,
    year(date)::INT AS year,
    description,
    count(*) AS line_count,
    coalesce(sum(debit), 0)::DECIMAL(28, 4) AS debit,
    coalesce(sum(credit), 0)::DECIMAL(28, 4) AS credit,
    coalesce(sum(-balance), 0)::DECIMAL(28, 4) AS amount
FROM dated_lines
JOIN code_prefixes USING (account_code)
LEFT JOIN load_dimension ON account_number = prefix
GROUP BY ALL
