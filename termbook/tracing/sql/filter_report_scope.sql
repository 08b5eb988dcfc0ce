-- uses: book_lines, filter_business_unit
SELECT agreement_id, order_item_id, account_id, product_id
FROM book_lines JOIN filter_business_unit USING (account_id)
WHERE live
