-- uses: measured_agreements, order_lines
SELECT agreement_id, order_item_id, line_value, g.fx::DECIMAL(9,6) AS fx,
       round(g.fx * line_value, 2)::DECIMAL(18,2) AS value_usd
FROM measured_agreements g JOIN order_lines USING (order_id)
