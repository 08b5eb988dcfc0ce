-- uses: report_lines
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY agreement_id, order_item_id) AS order_copy,
           row_number() OVER (PARTITION BY agreement_id, quote_item_id) AS quote_copy
    FROM report_lines
)
SELECT agreement_id, count(*) AS joined_rows, count(DISTINCT order_item_id) AS order_lines,
       sum(line_value)::DECIMAL(18,4) AS joined_value,
       (sum(line_value) FILTER (order_copy = 1))::DECIMAL(18,4) AS single_value,
       sum(renewal_value)::DECIMAL(18,4) AS joined_renewal,
       (sum(renewal_value) FILTER (quote_copy = 1))::DECIMAL(18,4) AS single_renewal,
       bool_or(order_copy > 1 OR (quote_copy > 1 AND quote_item_id IS NOT NULL)) AS repeated
FROM copies
GROUP BY ALL
