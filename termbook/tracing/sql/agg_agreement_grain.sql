-- uses: report_lines
SELECT customer_code, customer_name, subclass, secondary_subclass, owner_last_name, owner_first_name,
       agreement_num, revision, multi_term_flag, multi_term_end, sub_start, sub_end, renewal_start,
       renewal_end, contact_last_name, contact_first_name, contact_email, contact_phone, term_type,
       aar_pct, order_type, currency, total_value, count(*) AS line_count
FROM report_lines
GROUP BY ALL
