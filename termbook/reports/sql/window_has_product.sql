-- uses: report_lines
SELECT agreement_id, contact_id, order_item_id, quote_id, quote_item_id, account_id, product_code,
       if(agreement_id IN (SELECT agreement_id FROM report_lines WHERE product_code = 'P146'), 'Y', 'N')
           AS has_product
FROM report_lines
