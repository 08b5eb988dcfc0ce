-- uses: revenue_schedule, accounts
WITH months AS (
    SELECT *, lag(deferred_usd) OVER (PARTITION BY agreement_id ORDER BY month_start) AS carried
    FROM revenue_schedule JOIN book USING (agreement_id) LEFT JOIN accounts USING (account_id)
)
SELECT month_start, bu_name, coalesce(sum(carried), 0)::DECIMAL(18,2) AS opening_usd,
       sum(if(carried IS NULL, value_usd, 0))::DECIMAL(18,2) AS started_usd,
       sum(earned_usd)::DECIMAL(18,2) AS earned_usd, sum(deferred_usd)::DECIMAL(18,2) AS closing_usd
FROM months
GROUP BY ALL
