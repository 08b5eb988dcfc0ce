-- uses: balances
WITH moves AS (
    SELECT account_id, month_start,
           lag(balance, 1, 0) OVER (PARTITION BY account_id ORDER BY month_start) AS opening_usd,
           balance AS closing_usd
    FROM balances QUALIFY opening_usd <> closing_usd
)
SELECT *, CASE WHEN month_start = min(month_start) OVER (PARTITION BY account_id) THEN 'new'
               WHEN opening_usd = 0 THEN 'returned'
               WHEN closing_usd = 0 THEN 'churn'
               WHEN closing_usd > opening_usd THEN 'expansion' ELSE 'contraction' END AS movement
FROM moves
