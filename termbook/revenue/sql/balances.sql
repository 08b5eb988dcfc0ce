-- Every account's balance on the first day of every month.
-- uses: book, month_starts
SELECT account_id, month_start,
       coalesce(sum(annualized_usd) FILTER (month_start BETWEEN start_date AND end_date), 0)
           ::DECIMAL(18,2) AS balance
FROM book JOIN month_starts ON account_id IS NOT NULL
GROUP BY ALL
