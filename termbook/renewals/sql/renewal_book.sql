-- uses: book, latest_quotes, quote_lines
WITH offers AS (
    SELECT quote_id, sum(renewal_value) AS r
    FROM quote_lines JOIN counted_products USING (product_id) GROUP BY ALL
)
SELECT agreement_id, account_id, live, end_date, annualized_usd,
       coalesce(quote_count, 0) AS quote_count, quote_id, renewal_months,
       (trunc(fx * r * 120000)::BIGINT // renewal_tenths * 0.001)::DECIMAL(18,2)
           AS annualized_renewal_usd,
       CASE WHEN annualized_usd > 0 THEN (annualized_renewal_usd - annualized_usd) / annualized_usd END
           AS uplift
FROM book LEFT JOIN latest_quotes USING (origin_quote_id) LEFT JOIN offers USING (quote_id)
