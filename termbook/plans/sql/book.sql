-- uses: booked, book_lines
WITH totals AS (SELECT agreement_id, count(*) AS n, sum(line_value) AS v FROM book_lines GROUP BY ALL)
SELECT booked.*, coalesce(n, 0) AS line_count, round(fx * v, 2)::DECIMAL(18,2) AS value_usd,
       (trunc(fx * v * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS annualized_usd
FROM booked LEFT JOIN totals USING (agreement_id)
