-- uses: products
SELECT order_item_id, product_id, product_code, product_name
FROM order_item JOIN products USING (product_id)
