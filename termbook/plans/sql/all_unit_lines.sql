-- uses: measured_agreements, measured_quotes, accounts, contacts, counted_products
-- uses: order_lines, quote_lines
SELECT g.*, bu_name, customer_code, customer_name, subclass, secondary_subclass,
       owner.contact_id AS owner_id, owner.last_name AS owner_last_name,
       owner.first_name AS owner_first_name, owner.job_title AS owner_job_title,
       c.contact_id, c.last_name AS contact_last_name, c.first_name AS contact_first_name,
       c.email AS contact_email, c.phone AS contact_phone,
       nullif(order_type, '') AS order_type, order_item_id, line_value, p.*,
       q.quote_id, renewal_start, renewal_end, renewal_months, renewal_tenths,
       quote_item_id, renewal_value
FROM measured_agreements g
JOIN accounts a ON a.account_id = g.account_id
JOIN sales_position s ON s.position_id = a.position_id
JOIN contacts owner ON owner.contact_id = s.employee_id
JOIN contacts c ON c.person_id = g.person_id
JOIN sales_order o ON o.order_id = g.order_id
JOIN order_lines l ON l.order_id = g.order_id
JOIN counted_products p ON p.product_id = l.product_id
LEFT JOIN measured_quotes q ON q.origin_quote_id = g.origin_quote_id
LEFT JOIN quote_lines r ON r.quote_id = q.quote_id AND r.product_id = l.product_id
WHERE status = 'Active' AND coalesce(trial_flag, 'N') = 'N' AND sub_end > TIMESTAMP '2025-01-01'
  AND bu_id IN (SELECT bu_id FROM business_unit)
