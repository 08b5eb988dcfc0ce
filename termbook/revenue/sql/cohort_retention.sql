-- uses: balances
WITH cohorts AS (
    SELECT account_id, min(month_start) AS cohort_month FROM balances WHERE balance > 0 GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(*) AS cohort_size, count(*) FILTER (balance > 0) AS active_accounts,
       sum(greatest(balance, 0))::DECIMAL(18,2) AS recurring_usd
FROM cohorts JOIN balances USING (account_id)
WHERE month_start >= cohort_month
GROUP BY ALL
