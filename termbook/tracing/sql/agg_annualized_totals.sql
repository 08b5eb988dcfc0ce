-- uses: agreement_rows
SELECT customer_code, agreement_key, contact_email, renewal_start, renewal_end, term_months,
       annualized_doc, annualized_usd, renewal_months, annualized_renewal_doc, annualized_renewal_usd
FROM agreement_rows WHERE bu_name = 'United Kingdom'
