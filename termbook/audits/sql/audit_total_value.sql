-- uses: order_lines
SELECT agreement_id, total_value, sum(line_value)::DECIMAL(18,4) AS lines_total,
       (total_value - lines_total)::DECIMAL(18,4) AS difference,
       count(order_item_id) AS line_count, count(order_item_id) - count(line_value) AS unpriced_lines
FROM agreement LEFT JOIN order_lines USING (order_id)
GROUP BY agreement_id, total_value
HAVING abs(difference) > 0.01 OR (total_value IS NULL) <> (lines_total IS NULL)
