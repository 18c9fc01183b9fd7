-- uses: labelled_lines
WITH RECURSIVE members AS (
    SELECT DISTINCT move_id, account_id
    FROM labelled_lines
    QUALIFY bool_and(statement = 'Compte de résultats') OVER (PARTITION BY move_id)
        AND account_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.account_id, other.account_id AS neighbour
    FROM members one JOIN members other USING (move_id)
),
reached (account_id, origin) AS (
    SELECT account_id, account_id FROM links GROUP BY ALL HAVING account_id = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (account_id) WHERE origin < neighbour
)
SELECT
    account_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(amount) OVER (PARTITION BY group_id), 0)::DECIMAL(28, 4) AS group_amount
FROM (SELECT account_id, min(origin) AS group_id FROM reached GROUP BY account_id)
JOIN (SELECT account_id, sum(balance) AS amount FROM labelled_lines GROUP BY account_id)
    USING (account_id)
