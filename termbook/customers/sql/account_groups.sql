-- uses: book
WITH RECURSIVE buyers AS (
    SELECT DISTINCT account_id, person_id FROM agreement JOIN customer_account USING (account_id)
), reached(account_id, other) AS (
    SELECT account_id, account_id FROM customer_account
    UNION
    SELECT b.account_id, r.other
    FROM reached r JOIN buyers a USING (account_id) JOIN buyers b USING (person_id)
    WHERE r.other < b.account_id
), members AS (
    SELECT account_id, min(other) AS group_id FROM reached GROUP BY ALL
), revenue AS (
    SELECT account_id, sum(annualized_usd) AS usd FROM book WHERE live GROUP BY ALL
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(usd) OVER (PARTITION BY group_id), 0)::DECIMAL(18,2) AS group_usd
FROM members LEFT JOIN revenue USING (account_id)
