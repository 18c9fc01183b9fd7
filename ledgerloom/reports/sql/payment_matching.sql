-- uses: dated_lines
WITH lines AS (
    SELECT *, sum(size) OVER (PARTITION BY side, account_id, is_invoice
                              ORDER BY date NULLS FIRST, id) AS through
    FROM (
        SELECT DISTINCT
            if(account_code LIKE '41%', 'customer', 'supplier') AS side, account_id, id, date,
            (account_code LIKE '41%') = (balance > 0) AS is_invoice, abs(balance) AS size
        FROM dated_lines
        WHERE left(account_code, 2) IN ('40', '41') AND account_id IS NOT NULL AND balance != 0
    )
),
matches AS (
    SELECT side, account_id, i.id AS invoice_id, p.id AS payment_id,
        i.date AS invoice_date, p.date AS payment_date,
        least(i.through, p.through) - greatest(i.through - i.size, p.through - p.size) AS amount
    FROM lines i JOIN lines p USING (side, account_id)
    WHERE i.is_invoice AND NOT p.is_invoice AND amount > 0
),
settled AS (
    SELECT id, sum(amount) AS amount
    FROM (SELECT unnest([invoice_id, payment_id]) AS id, amount FROM matches) GROUP BY id
)
SELECT * REPLACE (amount::DECIMAL(18, 4) AS amount), (payment_date - invoice_date)::INT AS days_to_pay
FROM (
    SELECT * FROM matches
    UNION ALL
    SELECT side, account_id, if(is_invoice, id, NULL), if(is_invoice, NULL, id),
        if(is_invoice, date, NULL), if(is_invoice, NULL, date), size - coalesce(amount, 0)
    FROM lines LEFT JOIN settled USING (id)
)
WHERE amount > 0
