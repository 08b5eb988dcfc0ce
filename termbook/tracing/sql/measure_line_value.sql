-- uses: order_lines
SELECT order_item_id, extended_price, quantity, unit_price, line_value FROM order_lines
