-- uses: published_rows
SELECT
    table_name,
    version,
    count(*) AS row_count,
    count(*) FILTER (date IS NULL AND table_name != 'accounts') AS undated_rows,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount
FROM published_rows
GROUP BY ALL
