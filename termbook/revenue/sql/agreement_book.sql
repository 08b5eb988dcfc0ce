-- uses: book
SELECT agreement_id, account_id, live, start_date, end_date, currency, term_months, line_count,
       value_usd, annualized_usd
FROM book
