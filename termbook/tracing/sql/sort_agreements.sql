-- uses: agreement_rows
SELECT customer_code, sub_end, sub_start, agreement_num, revision, annualized_usd
FROM agreement_rows WHERE bu_name = 'United Kingdom'
ORDER BY ALL
