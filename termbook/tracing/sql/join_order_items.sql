-- uses: order_lines
SELECT order_id, order_item_id, product_id, line_value FROM sales_order JOIN order_lines USING (order_id)
