-- uses: renewal_outcomes, accounts
SELECT date_trunc('quarter', end_date)::DATE AS due_quarter, subclass, term_type,
       count(*) AS due_count, count(*) FILTER (outcome = 'renewed') AS renewed_count,
       count(*) FILTER (gap_days > 0) AS late_count,
       coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS due_usd,
       coalesce(sum(successor_usd), 0)::DECIMAL(18,2) AS renewed_usd,
       renewed_count / due_count AS count_rate,
       CASE WHEN due_usd > 0 THEN renewed_usd / due_usd END AS value_rate
FROM renewal_outcomes
JOIN (SELECT agreement_id, term_type FROM agreements) USING (agreement_id)
LEFT JOIN accounts USING (account_id)
GROUP BY due_quarter, subclass, term_type
