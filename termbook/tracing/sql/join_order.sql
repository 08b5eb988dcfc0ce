SELECT agreement_id, order_id, nullif(order_type, '') AS order_type
FROM agreement JOIN sales_order USING (order_id)
