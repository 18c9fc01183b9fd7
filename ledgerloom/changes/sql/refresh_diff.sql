-- uses: classified_actuals, updated_actuals
SELECT
    coalesce(old.id, new.id) AS id,
    CASE WHEN old.id IS NULL THEN 'added'
         WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old.date AS old_date, new.date AS new_date,
    old.account_code AS old_account_code, new.account_code AS new_account_code,
    old.statement AS old_statement, new.statement AS new_statement,
    old.category AS old_category, new.category AS new_category,
    old.balance AS old_balance, new.balance AS new_balance,
    (coalesce(new.balance, 0)::DECIMAL(28, 4) - coalesce(old.balance, 0))::DECIMAL(28, 4) AS delta
FROM (SELECT DISTINCT * FROM classified_actuals) old
FULL JOIN updated_actuals new ON new.id = old.id
WHERE (old.date, old.account_code, old.statement, old.category, old.balance)
    IS DISTINCT FROM (new.date, new.account_code, new.statement, new.category, new.balance)
