SELECT account_id, bu_id, nullif(bu_name, '') AS bu_name
FROM customer_account JOIN business_unit USING (bu_id)
