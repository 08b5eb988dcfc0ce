WITH links(link, target) AS (VALUES
    ('agreement.account_id', 'account'), ('agreement.order_id', 'order'),
    ('agreement.person_id', 'person'), ('agreement.origin_quote_id', 'quote'),
    ('customer_account.bu_id', 'unit'), ('customer_account.position_id', 'position'),
    ('sales_position.employee_id', 'contact'), ('order_item.order_id', 'order'),
    ('order_item.product_id', 'product'), ('sales_quote.origin_quote_id', 'quote'),
    ('quote_item.quote_id', 'quote'), ('quote_item.product_id', 'product')
), pointers(link, id) AS (
    SELECT 'agreement.account_id', account_id FROM agreement
    UNION ALL SELECT 'agreement.order_id', order_id FROM agreement
    UNION ALL SELECT 'agreement.person_id', person_id FROM agreement
    UNION ALL SELECT 'agreement.origin_quote_id', origin_quote_id FROM agreement
    UNION ALL SELECT 'customer_account.bu_id', bu_id FROM customer_account
    UNION ALL SELECT 'customer_account.position_id', position_id FROM customer_account
    UNION ALL SELECT 'sales_position.employee_id', employee_id FROM sales_position
    UNION ALL SELECT 'order_item.order_id', order_id FROM order_item
    UNION ALL SELECT 'order_item.product_id', product_id FROM order_item
    UNION ALL SELECT 'sales_quote.origin_quote_id', origin_quote_id FROM sales_quote
    UNION ALL SELECT 'quote_item.quote_id', quote_id FROM quote_item
    UNION ALL SELECT 'quote_item.product_id', product_id FROM quote_item
), targets(target, id, matches) AS (
    SELECT 'account', account_id, count(*) FROM customer_account GROUP BY 2
    UNION ALL SELECT 'order', order_id, count(*) FROM sales_order GROUP BY 2
    UNION ALL SELECT 'person', person_id, count(*) FROM contact GROUP BY 2
    UNION ALL SELECT 'contact', contact_id, count(*) FROM contact GROUP BY 2
    UNION ALL SELECT 'quote', quote_id, count(*) FROM sales_quote GROUP BY 2
    UNION ALL SELECT 'unit', bu_id, count(*) FROM business_unit GROUP BY 2
    UNION ALL SELECT 'position', position_id, count(*) FROM sales_position GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(*) FROM product GROUP BY 2
)
SELECT l.link, count(p.link) AS row_count, count(p.link) - count(p.id) AS null_rows,
       count(p.id) FILTER (matches IS NULL) AS orphan_rows,
       count(DISTINCT p.id) FILTER (matches IS NULL) AS orphan_ids,
       count(*) FILTER (matches > 1) AS ambiguous_rows
FROM links l
LEFT JOIN pointers p ON p.link = l.link
LEFT JOIN targets t ON t.target = l.target AND t.id = p.id
GROUP BY ALL
