-- The agreement-level rows of the "lines" that the surrounding query provides.
WITH sums AS (
    SELECT bu_name, customer_code, customer_name, subclass, secondary_subclass, owner_last_name,
           owner_first_name, agreement_key, multi_term_flag, multi_term_end, sub_start, sub_end,
           contact_last_name, contact_first_name, contact_email, contact_phone, term_months,
           term_type, aar_pct, order_type, currency, total_value,
           agreement_num, revision, renewal_start, renewal_end, renewal_months, term_tenths,
           renewal_tenths, fx, count(*) AS line_count, sum(line_value) AS v, sum(renewal_value) AS r
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (renewal_tenths),
       ((total_value * 10000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS monthly_commitment,
       round(v, 2)::DECIMAL(18,2) AS value_doc,
       ((v * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS annualized_doc,
       round(r, 2)::DECIMAL(18,2) AS renewal_doc,
       ((r * 120000)::BIGINT // renewal_tenths * 0.001)::DECIMAL(18,2) AS annualized_renewal_doc,
       round(fx * v, 2)::DECIMAL(18,2) AS value_usd,
       (trunc(fx * v * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS annualized_usd,
       round(fx * r, 2)::DECIMAL(18,2) AS renewal_usd,
       (trunc(fx * r * 120000)::BIGINT // renewal_tenths * 0.001)::DECIMAL(18,2)
           AS annualized_renewal_usd
FROM sums
