SELECT
    account.id AS account_id,
    account.code AS account_code,
    standard.id AS template_id,
    standard.code AS template_code,
    standard.account_type,
    CASE WHEN standard.id IS NULL THEN 'none'
         WHEN standard.code = account.code THEN 'exact' ELSE 'prefix' END AS match_kind
FROM erp_accounts account
LEFT JOIN account_templates standard
    ON standard.code != '' AND starts_with(account.code, standard.code)
QUALIFY row_number() OVER (
    PARTITION BY account.id ORDER BY length(standard.code) DESC, standard.id
) = 1
