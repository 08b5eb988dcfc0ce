-- uses: seat_prices
WITH starts AS (
    SELECT account_id, product_id, start_date, max(seat_usd) AS seat_usd
    FROM seat_prices WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT s.*, p.start_date AS previous_start, p.seat_usd AS previous_usd,
       s.seat_usd / nullif(p.seat_usd, 0) AS change_ratio
FROM starts s
ASOF LEFT JOIN starts p
    ON p.account_id = s.account_id AND p.product_id = s.product_id AND s.start_date > p.start_date
