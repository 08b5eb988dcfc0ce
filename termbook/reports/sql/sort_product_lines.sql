-- uses: report_lines
WITH ranked AS (
    SELECT agreement_id, contact_id, order_item_id, quote_id, quote_item_id, customer_code, sub_end,
           sub_start, agreement_num, revision, product_code,
           rank() OVER (ORDER BY customer_code, sub_end, sub_start, agreement_num, revision,
                                 product_code) AS sort_rank
    FROM report_lines
)
SELECT *, row_number() OVER (ORDER BY sort_rank, agreement_id, contact_id, order_item_id, quote_id,
                                      quote_item_id) AS row_no
FROM ranked
