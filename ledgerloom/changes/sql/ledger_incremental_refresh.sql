-- uses: updated_actuals, dated_lines, combined_plans
WITH stored AS (
    SELECT date, 'Actuals' AS version, statement, balance FROM updated_actuals
    UNION ALL
    SELECT date, version, statement, balance FROM combined_plans WHERE statement IS NOT NULL
),
touched AS (
    SELECT DISTINCT date_trunc('month', date) AS touched_month, true AS is_touched
    FROM (SELECT id, date FROM updated_actuals UNION ALL SELECT id, date FROM dated_lines)
    WHERE id IN (SELECT id FROM journal_changes)
)
SELECT
    date_trunc('month', date)::DATE AS month,
    version,
    statement,
    count(*) AS row_count,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS amount,
    coalesce(is_touched, false) AS rewritten
FROM stored
LEFT JOIN touched ON touched_month IS NOT DISTINCT FROM date_trunc('month', date)
GROUP BY ALL
