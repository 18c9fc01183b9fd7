-- uses: labelled_lines
SELECT
    month,
    statement,
    category,
    sum(if(balance > 0, balance, 0))::DECIMAL(28, 4) AS cash_in,
    sum(if(balance < 0, -balance, 0))::DECIMAL(28, 4) AS cash_out,
    coalesce(sum(balance), 0)::DECIMAL(28, 4) AS net_cash,
    count(DISTINCT move_id) AS entry_count
FROM (SELECT DISTINCT * FROM labelled_lines WHERE statement != 'Trésorerie')
JOIN (
    SELECT move_id, date_trunc('month', min(date))::DATE AS month
    FROM labelled_lines
    WHERE statement = 'Trésorerie'
    GROUP BY move_id
) USING (move_id)
GROUP BY ALL
