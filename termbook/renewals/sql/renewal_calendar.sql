-- uses: renewal_book, accounts
SELECT bu_name, date_trunc('month', end_date)::DATE AS due_month, count(*) AS due_count,
       coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS due_usd,
       count(*) FILTER (quote_count > 0) AS quoted_count,
       coalesce(sum(annualized_renewal_usd), 0)::DECIMAL(18,2) AS quoted_usd,
       coalesce(sum(annualized_usd) FILTER (quote_count = 0), 0)::DECIMAL(18,2) AS unquoted_usd
FROM renewal_book LEFT JOIN accounts USING (account_id)
WHERE live
GROUP BY ALL
