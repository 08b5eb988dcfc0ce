WITH RECURSIVE rooted(quote_id, root_quote_id, depth) AS (
    SELECT quote_id, quote_id, 0 FROM sales_quote q
    WHERE NOT EXISTS (FROM sales_quote parent WHERE parent.quote_id = q.origin_quote_id)
    UNION ALL
    SELECT q.quote_id, root_quote_id, depth + 1
    FROM rooted r JOIN sales_quote q ON q.origin_quote_id = r.quote_id
)
SELECT quote_id, root_quote_id, depth, depth IS NULL AS circular
FROM sales_quote LEFT JOIN rooted USING (quote_id)
