-- uses: book_lines
SELECT *, year(start_date)::INTEGER AS start_year,
       (trunc(fx * line_value * 12000000)::BIGINT // (term_tenths * quantity * 100)::BIGINT * 0.001)
           ::DECIMAL(18,2) AS seat_usd
FROM book_lines
WHERE line_value > 0 AND quantity > 0 AND term_months > 0
