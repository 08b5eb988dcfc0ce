-- uses: report_lines
SELECT customer_code, customer_name, subclass, secondary_subclass, owner_last_name,
       owner_first_name, owner_job_title, agreement_key, multi_term_flag, multi_term_end, sub_start,
       sub_end, contact_last_name, contact_first_name, contact_email, contact_phone, term_months,
       term_type, aar_pct, order_type, product_code, product_name, product_class, gtm_type,
       item_type, package_level, product_type, currency, total_value,
       ((total_value * 10000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS monthly_commitment,
       line_value AS value_doc,
       ((line_value * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS annualized_doc,
       renewal_value AS renewal_doc,
       ((renewal_value * 120000)::BIGINT // renewal_tenths * 0.001)::DECIMAL(18,2)
           AS annualized_renewal_doc,
       round(fx * line_value, 2)::DECIMAL(18,2) AS value_usd,
       (trunc(fx * line_value * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2)
           AS annualized_usd,
       round(fx * renewal_value, 2)::DECIMAL(18,2) AS renewal_usd,
       (trunc(fx * renewal_value * 120000)::BIGINT // renewal_tenths * 0.001)::DECIMAL(18,2)
           AS annualized_renewal_usd
FROM report_lines
