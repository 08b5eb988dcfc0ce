-- uses: order_lines
SELECT order_item_id, line_value, round(line_value, 2)::DECIMAL(18,2) AS rounded_value FROM order_lines
