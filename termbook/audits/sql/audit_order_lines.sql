-- uses: order_lines
SELECT order_item_id, 'repeat' AS finding, order_id, line_value,
       min(order_item_id) OVER (PARTITION BY order_id, product_id, extended_price, quantity, unit_price)
           AS first_item_id
FROM order_lines WHERE order_id IS NOT NULL QUALIFY first_item_id < order_item_id
UNION ALL
SELECT order_item_id, 'unpriced', order_id, line_value, NULL FROM order_lines WHERE line_value IS NULL
UNION ALL
SELECT order_item_id, 'negative', order_id, line_value, NULL FROM order_lines WHERE line_value < 0
UNION ALL
SELECT order_item_id, 'price_mismatch', order_id, line_value, NULL FROM order_lines
WHERE abs(extended_price - quantity::DECIMAL(20,2) * unit_price) > 0.01
