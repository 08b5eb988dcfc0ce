-- uses: price_benchmarks
SELECT agreement_id, order_item_id, account_id, product_id, seat_usd, median_usd,
       round((median_usd - seat_usd) * quantity, 2)::DECIMAL(18,2) AS shortfall_usd
FROM seat_prices JOIN price_benchmarks USING (product_id, start_year)
WHERE live AND line_count >= 10 AND seat_usd < 0.5 * median_usd
