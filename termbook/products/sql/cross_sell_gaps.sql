-- uses: product_holdings, accounts
WITH held AS (
    SELECT account_id, product_id, subclass FROM product_holdings JOIN accounts USING (account_id)
), customers AS (
    SELECT account_id, subclass, count(*) OVER (PARTITION BY subclass) AS sector_size
    FROM (SELECT DISTINCT account_id, subclass FROM held)
), peers AS (
    SELECT subclass, product_id, count(*) AS peer_count FROM held GROUP BY ALL
)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY peer_count DESC, product_id))::INTEGER
           AS gap_rank,
       product_id, peer_count, peer_count / sector_size AS peer_share
FROM customers JOIN peers USING (subclass) ANTI JOIN held USING (account_id, product_id)
QUALIFY gap_rank <= 3
