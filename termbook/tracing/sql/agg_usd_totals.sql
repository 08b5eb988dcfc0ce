-- uses: agreement_rows
SELECT customer_code, agreement_key, contact_email, renewal_start, renewal_end, currency,
       fx::DECIMAL(9,6) AS fx, value_usd, renewal_usd
FROM agreement_rows WHERE bu_name = 'United Kingdom'
