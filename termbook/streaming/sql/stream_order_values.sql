-- uses: book_lines
SELECT date_trunc('month', start_date)::DATE AS start_month, nullif(order_type, '') AS order_type,
       product_class, count(*) AS line_count,
       round(coalesce(sum(fx * line_value), 0), 2)::DECIMAL(18,2) AS value_usd
FROM book_lines LEFT JOIN sales_order USING (order_id)
GROUP BY ALL
