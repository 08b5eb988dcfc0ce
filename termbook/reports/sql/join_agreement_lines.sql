-- uses: report_lines
SELECT agreement_id, contact_id, order_item_id, quote_id, quote_item_id, account_id, owner_id,
       product_id, line_value, renewal_value
FROM report_lines
