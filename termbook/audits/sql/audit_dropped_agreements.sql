-- uses: agreements, accounts, counted_products
SELECT agreement_id,
       CASE WHEN status IS DISTINCT FROM 'Active' THEN 'not_active'
            WHEN trial_flag <> 'N' THEN 'trial'
            WHEN sub_end IS NULL OR sub_end <= TIMESTAMP '2025-01-01' THEN 'ended'
            WHEN a.account_id IS NULL THEN 'no_account'
            WHEN bu_name IS DISTINCT FROM 'United Kingdom' THEN 'other_unit'
            WHEN s.position_id IS NULL THEN 'no_position'
            WHEN NOT EXISTS (FROM contact c WHERE c.contact_id = s.employee_id) THEN 'no_owner'
            WHEN NOT EXISTS (FROM contact c WHERE c.person_id = g.person_id) THEN 'no_contact'
            WHEN NOT EXISTS (FROM sales_order o WHERE o.order_id = g.order_id) THEN 'no_order'
            WHEN NOT EXISTS (FROM order_item l WHERE l.order_id = g.order_id) THEN 'no_lines'
            WHEN NOT EXISTS (FROM order_item l JOIN counted_products USING (product_id)
                             WHERE l.order_id = g.order_id) THEN 'no_counted_product'
            ELSE 'reported' END AS outcome
FROM agreements g
LEFT JOIN accounts a ON a.account_id = g.account_id
LEFT JOIN sales_position s ON s.position_id = a.position_id
