-- uses: booked, book_lines, latest_quotes, quote_lines
WITH ordered AS (
    SELECT agreement_id, product_id, true AS on_order, sum(quantity) AS seats,
           (trunc(fx * sum(line_value) * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS usd
    FROM book_lines JOIN latest_quotes USING (origin_quote_id)
    WHERE live GROUP BY agreement_id, product_id, fx, term_tenths
), offered AS (
    SELECT agreement_id, product_id, true AS on_quote, sum(quantity) AS seats,
           (trunc(fx * sum(renewal_value) * 120000)::BIGINT // renewal_tenths * 0.001)::DECIMAL(18,2)
               AS usd
    FROM booked JOIN latest_quotes USING (origin_quote_id)
    JOIN quote_lines USING (quote_id) JOIN counted_products USING (product_id)
    WHERE live GROUP BY agreement_id, product_id, fx, renewal_tenths
)
SELECT agreement_id, product_id,
       CASE WHEN on_order AND on_quote THEN 'kept' WHEN on_order THEN 'dropped' ELSE 'added' END
           AS movement,
       if(on_order, o.seats, 0)::DECIMAL(18,2) AS current_quantity,
       if(on_quote, q.seats, 0)::DECIMAL(18,2) AS renewal_quantity,
       if(on_order, o.usd, 0) AS current_usd, if(on_quote, q.usd, 0) AS renewal_usd,
       CASE WHEN o.seats > 0 AND q.usd IS NOT NULL
            THEN ((q.seats - o.seats) * o.usd * 100000)::BIGINT // (o.seats * 100)::BIGINT * 0.001
            END::DECIMAL(18,2) AS volume_usd,
       (q.usd - o.usd - volume_usd)::DECIMAL(18,2) AS price_usd
FROM ordered o FULL JOIN offered q USING (agreement_id, product_id)
