-- uses: product_holdings
SELECT grouping(product_class, gtm_type, item_type, product_type)::INTEGER AS rolled_up,
       product_class, gtm_type, item_type, product_type,
       count(DISTINCT account_id) AS account_count, count(DISTINCT product_id) AS product_count,
       sum(annualized_usd)::DECIMAL(18,2) AS annualized_usd
FROM product_holdings JOIN products USING (product_id)
GROUP BY CUBE (product_class, gtm_type, item_type, product_type)
HAVING count(*) > 0
