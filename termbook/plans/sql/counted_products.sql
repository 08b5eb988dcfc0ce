-- uses: products
SELECT * FROM products WHERE product_code NOT IN (SELECT 'P' || n FROM range(1, 17) AS excluded(n))
