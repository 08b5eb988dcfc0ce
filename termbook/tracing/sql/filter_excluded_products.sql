-- uses: counted_products
SELECT order_item_id, order_id, product_code FROM order_item JOIN counted_products USING (product_id)
