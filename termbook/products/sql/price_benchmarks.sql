-- uses: seat_prices
WITH listed AS (
    SELECT product_id, start_year, count(*) AS line_count, list_sort(list(seat_usd)) AS prices
    FROM seat_prices GROUP BY ALL
)
SELECT product_id, start_year, line_count, prices[(line_count + 9) // 10] AS p10_usd,
       prices[(line_count + 1) // 2] AS median_usd, prices[(9 * line_count + 9) // 10] AS p90_usd
FROM listed
