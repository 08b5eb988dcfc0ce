-- uses: book, month_starts, accounts
SELECT month_start, bu_name, count(*) AS agreement_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS recurring_usd
FROM book
JOIN month_starts ON month_start BETWEEN start_date AND end_date
LEFT JOIN accounts USING (account_id)
GROUP BY ALL
