-- uses: agreement_rows
SELECT customer_code, agreement_key, contact_email, renewal_start, renewal_end,
       v::DECIMAL(18,4) AS order_total
FROM agreement_rows WHERE bu_name = 'United Kingdom'
