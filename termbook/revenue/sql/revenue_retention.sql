-- uses: balances, accounts
WITH base AS (
    SELECT *, lag(balance, 12) OVER (PARTITION BY account_id ORDER BY month_start) AS earlier
    FROM balances QUALIFY earlier > 0
)
SELECT month_start, subclass, count(*) AS base_accounts,
       count(*) FILTER (balance > 0) AS kept_accounts, sum(earlier)::DECIMAL(18,2) AS base_usd,
       sum(balance) / base_usd AS net_retention,
       sum(greatest(least(balance, earlier), 0)) / base_usd AS gross_retention
FROM base LEFT JOIN accounts USING (account_id)
GROUP BY month_start, subclass
