-- uses: measured_agreements, order_lines
SELECT agreement_id, order_item_id, line_value, term_months,
       ((line_value * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS annualized_doc
FROM measured_agreements JOIN order_lines USING (order_id)
