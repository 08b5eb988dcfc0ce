-- The first day of every month from before the first agreement up to the run.
SELECT unnest(generate_series(date_trunc('month', min(sub_start)), TIMESTAMP '2025-01-01',
                              INTERVAL 1 MONTH))::DATE AS month_start
FROM agreement
