-- uses: product_holdings, accounts
SELECT subclass,
       (row_number() OVER (PARTITION BY subclass ORDER BY sum(h.annualized_usd) DESC, product_id))
           ::INTEGER AS product_rank,
       product_id, product_code, product_name, count(*) AS account_count,
       sum(h.annualized_usd)::DECIMAL(18,2) AS annualized_usd
FROM product_holdings h JOIN products USING (product_id) LEFT JOIN accounts USING (account_id)
GROUP BY subclass, product_id, product_code, product_name
QUALIFY product_rank <= 10
