-- uses: agreement_rows
SELECT customer_code, agreement_key, contact_email, renewal_start, renewal_end,
       r::DECIMAL(18,4) AS renewal_total
FROM agreement_rows WHERE bu_name = 'United Kingdom'
