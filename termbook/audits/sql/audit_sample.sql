-- uses: book
WITH laid_out AS (
    SELECT agreement_id, value_usd, sum(value_usd) OVER (ORDER BY agreement_id) AS so_far,
           sum(value_usd) OVER () AS whole
    FROM book WHERE live AND value_usd > 0
), points AS (
    SELECT (k - 0.5) * (SELECT max(whole) FROM laid_out) * 0.005 AS point FROM range(1, 201) AS r(k)
)
SELECT agreement_id, value_usd, so_far::DECIMAL(18,2) AS cumulative_usd, count(*)::INTEGER AS hits
FROM points JOIN laid_out ON so_far >= point AND so_far - value_usd < point
GROUP BY ALL
