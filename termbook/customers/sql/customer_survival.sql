-- uses: customer_cover_spans, accounts
WITH spans AS (
    SELECT subclass, span_end < DATE '2024-12-31' AS has_lapsed,
           (least(span_end, DATE '2024-12-31') - span_start + 1)::INTEGER AS duration_days
    FROM customer_cover_spans LEFT JOIN accounts USING (account_id)
    WHERE span_start < DATE '2025-01-01'
), lapses AS (
    SELECT subclass, duration_days,
           (SELECT count(*) FROM spans o
            WHERE o.subclass IS NOT DISTINCT FROM s.subclass AND o.duration_days >= s.duration_days)
               AS at_risk,
           count(*) AS lapsed
    FROM spans s WHERE has_lapsed GROUP BY subclass, duration_days
)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY subclass ORDER BY duration_days) AS survival
FROM lapses
