-- uses: report_lines
SELECT agreement_id, quote_item_id, quote_id, product_id,
       if(product_id IN (SELECT product_id FROM counted_products), 'not_on_order', 'uncounted_product')
           AS reason,
       renewal_value
FROM (SELECT DISTINCT agreement_id, origin_quote_id FROM report_lines)
JOIN sales_quote USING (origin_quote_id)
JOIN quote_lines USING (quote_id)
ANTI JOIN (SELECT agreement_id, quote_item_id FROM report_lines) USING (agreement_id, quote_item_id)
