-- uses: product_holdings
WITH held AS (
    SELECT account_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM product_holdings
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS both_count,
       count(*) / a.holders AS attach_rate,
       count(*) / a.holders / (b.holders / (SELECT count(DISTINCT account_id) FROM held)) AS lift
FROM held a JOIN held b ON a.account_id = b.account_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3
