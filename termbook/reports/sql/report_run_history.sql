-- uses: report_agreement_level
SELECT run_time::DATE AS run_date, count(*) AS row_count,
       sum(annualized_usd)::DECIMAL(18,2) AS annualized_usd,
       sum(annualized_renewal_usd)::DECIMAL(18,2) AS annualized_renewal_usd
FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS runs(run_time)
JOIN report_agreement_level ON sub_end > run_time
GROUP BY ALL
