-- uses: product_holdings
WITH RECURSIVE held AS (
    SELECT account_id, product_id, (SELECT count(DISTINCT account_id) FROM product_holdings) AS n
    FROM product_holdings
), grown(account_id, product_ids, account_count, n) AS (
    SELECT account_id, [product_id], count(*) OVER (PARTITION BY product_id), n FROM held
    UNION ALL
    SELECT account_id, list_append(product_ids, product_id),
           count(*) OVER (PARTITION BY product_ids, product_id), g.n
    FROM grown g JOIN held USING (account_id)
    WHERE len(product_ids) < 5 AND product_id > product_ids[-1]
      AND account_count >= greatest(3, 0.002 * g.n)
)
SELECT DISTINCT product_ids, len(product_ids)::INTEGER AS bundle_size, account_count,
       account_count / n AS support
FROM grown
WHERE len(product_ids) > 1 AND account_count >= greatest(3, 0.002 * n)
