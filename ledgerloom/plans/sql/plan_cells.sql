-- Both plan sheets with one row per period cell.
SELECT
    id, account_number, description AS account_name,
    strptime(period, 'p_%Y_%m_%d')::DATE AS date, balance, version
FROM (
    SELECT *, 'Forecast' AS version
    FROM forecast_sheet UNPIVOT INCLUDE NULLS (balance FOR period IN (COLUMNS('^p_.*')))
    UNION ALL
    SELECT *, 'Budget'
    FROM budget_sheet UNPIVOT INCLUDE NULLS (balance FOR period IN (COLUMNS('^p_.*')))
)
