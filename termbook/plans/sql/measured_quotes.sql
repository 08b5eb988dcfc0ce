-- uses: term_lengths
SELECT q.*, term_months AS renewal_months, term_tenths AS renewal_tenths
FROM sales_quote q LEFT JOIN term_lengths ON term_start = renewal_start AND term_end = renewal_end
