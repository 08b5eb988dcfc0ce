-- uses: book
WITH paying AS (
    SELECT account_id, sum(annualized_usd)::DECIMAL(18,2) AS usd FROM book
    WHERE live AND account_id IS NOT NULL GROUP BY ALL HAVING usd > 0
)
SELECT account_id, usd AS annualized_usd, row_number() OVER largest_first AS revenue_rank,
       (sum(usd) OVER largest_first)::DECIMAL(18,2) AS cumulative_usd,
       cumulative_usd / sum(usd) OVER () AS cumulative_share
FROM paying
WINDOW largest_first AS (ORDER BY usd DESC, account_id)
