-- uses: export_rows
WITH texts AS (
    SELECT
        export_id,
        row_no,
        cells[list_position(header, 'id')] AS id,
        cells[list_position(header, 'name')] AS name,
        cells[list_position(header, 'account_type')] AS account_type,
        cells[list_position(header, 'chart_template_id')] AS chart_template_id,
        cells[list_position(header, 'code')] AS code
    FROM export_rows
    WHERE model = 'account.account.template' AND list_bool_and([
        len([found FOR found IN header IF found = field]) = 1
        FOR field IN ['id', 'name', 'account_type', 'chart_template_id', 'code']
    ])
)
SELECT * REPLACE (
    try_cast(id AS BIGINT) AS id, try_cast(chart_template_id AS BIGINT) AS chart_template_id
)
FROM texts
WHERE regexp_full_match(texts.id, '[0-9]{1,18}')
    AND regexp_full_match(coalesce(texts.chart_template_id, '0'), '[0-9]{1,18}')
