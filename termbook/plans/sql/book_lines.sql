-- uses: booked, order_lines, counted_products
SELECT *, (trunc(fx * line_value * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2)
              AS annualized_usd
FROM booked JOIN order_lines USING (order_id) JOIN counted_products USING (product_id)
