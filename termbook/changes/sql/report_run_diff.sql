-- uses: report_agreement_level, report_incremental_refresh
WITH old_run AS (
    SELECT customer_code, agreement_key, count(*) AS n, sum(annualized_usd)::DECIMAL(18,2) AS usd,
           max(sub_end) AS last_end
    FROM report_agreement_level GROUP BY ALL
), new_run AS (
    SELECT customer_code, agreement_key, count(*) AS n, sum(annualized_usd)::DECIMAL(18,2) AS usd,
           max(sub_end) AS last_end
    FROM report_incremental_refresh WHERE sub_end > TIMESTAMP '2025-04-01' GROUP BY ALL
)
SELECT coalesce(a.customer_code, b.customer_code) AS customer_code,
       coalesce(a.agreement_key, b.agreement_key) AS agreement_key,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows, a.usd AS old_usd, b.usd AS new_usd,
       a.last_end AS old_end, b.last_end AS new_end
FROM old_run a
FULL JOIN new_run b
    ON a.customer_code IS NOT DISTINCT FROM b.customer_code AND a.agreement_key = b.agreement_key
WHERE (a.n, a.usd, a.last_end) IS DISTINCT FROM (b.n, b.usd, b.last_end)
