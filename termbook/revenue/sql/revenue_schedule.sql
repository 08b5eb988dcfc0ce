-- uses: book
WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE
                  AS month_start
    FROM book WHERE value_usd IS NOT NULL AND start_date <= end_date
), earned AS (
    SELECT *, (least(last_day(month_start), end_date) - greatest(month_start, start_date) + 1)::INTEGER
                  AS covered_days,
           ((value_usd * 1000)::BIGINT
            * (sum(covered_days) OVER (PARTITION BY agreement_id ORDER BY month_start))::BIGINT
            // (end_date - start_date + 1) * 0.001)::DECIMAL(18,2) AS so_far
    FROM months
)
SELECT agreement_id, month_start, covered_days,
       (so_far - lag(so_far, 1, 0) OVER (PARTITION BY agreement_id ORDER BY month_start))
           ::DECIMAL(18,2) AS earned_usd,
       (value_usd - so_far)::DECIMAL(18,2) AS deferred_usd
FROM earned
