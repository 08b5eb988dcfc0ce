SELECT order_item_id, (quantity::DECIMAL(20,2) * unit_price)::DECIMAL(31,6) AS implied_total,
       ((extended_price * 100000)::BIGINT // nullif((quantity * 100)::BIGINT, 0) * 0.001)::DECIMAL(18,2)
           AS implied_unit_price
FROM order_item
