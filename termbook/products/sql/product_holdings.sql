-- uses: book_lines
SELECT account_id, product_id, count(DISTINCT agreement_id) AS agreement_count,
       coalesce(sum(quantity), 0)::DECIMAL(18,2) AS quantity,
       coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS annualized_usd, min(end_date) AS next_end
FROM book_lines
WHERE live AND account_id IS NOT NULL
GROUP BY ALL
