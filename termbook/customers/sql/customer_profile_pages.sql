-- uses: book, accounts
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY end_date, agreement_id) + 99) // 100
                  AS page_no,
           (count(*) OVER (PARTITION BY account_id) + 99) // 100 AS page_count
    FROM book WHERE live
)
SELECT account_id, customer_code, customer_name, page_no, page_count,
       coalesce(sum(p.annualized_usd), 0)::DECIMAL(18,2) AS annualized_usd,
       list(struct_pack(agreement_id, end_date, p.annualized_usd) ORDER BY end_date, agreement_id)
           AS agreements
FROM accounts JOIN paged p USING (account_id)
GROUP BY ALL
