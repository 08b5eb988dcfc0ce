SELECT *, coalesce(extended_price, round(quantity::DECIMAL(20,2) * unit_price, 4))::DECIMAL(18,4)
              AS line_value
FROM order_item
