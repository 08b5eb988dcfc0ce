SELECT account_id, position_id, employee_id AS owner_id
FROM customer_account JOIN sales_position USING (position_id)
