-- uses: book, accounts
SELECT account_id, customer_code, customer_name,
       coalesce(sum(b.annualized_usd), 0)::DECIMAL(18,2) AS annualized_usd,
       list(struct_pack(agreement_id, end_date, b.annualized_usd) ORDER BY end_date, agreement_id)
           AS agreements,
       (SELECT coalesce(list_sort(list(DISTINCT product_code)), []) FROM book_lines l
        WHERE l.live AND l.account_id = a.account_id) AS product_codes
FROM accounts a JOIN book b USING (account_id)
WHERE live
GROUP BY a.account_id, customer_code, customer_name
