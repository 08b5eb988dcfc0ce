-- uses: agreements, term_lengths, rates
SELECT g.*, term_months, term_tenths, coalesce(rate, 1) AS fx,
       concat(agreement_num, ':', revision) AS agreement_key
FROM agreements g
LEFT JOIN term_lengths ON term_start = sub_start AND term_end = sub_end
LEFT JOIN rates USING (currency)
