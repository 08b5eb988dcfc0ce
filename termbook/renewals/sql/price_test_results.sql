-- uses: renewal_outcomes, accounts
WITH arms AS (
    SELECT subclass, rise_pct, count(*) AS due_count, avg((outcome = 'renewed')::INT) AS renewal_rate
    FROM renewal_outcomes JOIN price_test USING (agreement_id) LEFT JOIN accounts USING (account_id)
    WHERE rise_pct IS NOT NULL
    GROUP BY ALL
)
SELECT *, (1 + rise_pct / 100) * renewal_rate AS revenue_index,
       1.96 * (1 + rise_pct / 100) * sqrt(renewal_rate * (1 - renewal_rate) / due_count) AS margin,
       revenue_index - max(if(rise_pct = 0, renewal_rate, NULL)) OVER (PARTITION BY subclass) AS gain
FROM arms
