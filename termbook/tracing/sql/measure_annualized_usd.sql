-- uses: measured_agreements, order_lines
SELECT agreement_id, order_item_id, line_value, term_months, g.fx::DECIMAL(9,6) AS fx,
       (trunc(g.fx * line_value * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2)
           AS annualized_usd
FROM measured_agreements g JOIN order_lines USING (order_id)
