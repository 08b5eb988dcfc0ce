-- uses: quote_lines
SELECT agreement_id, order_item_id, quote_id, quote_item_id, renewal_value
FROM agreement
JOIN order_item USING (order_id)
LEFT JOIN sales_quote USING (origin_quote_id)
LEFT JOIN quote_lines USING (quote_id, product_id)
