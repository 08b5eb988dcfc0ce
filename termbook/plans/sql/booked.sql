-- uses: measured_agreements
SELECT *, status = 'Active' AND coalesce(sub_end > TIMESTAMP '2025-01-01', false) AS live,
       sub_start::DATE AS start_date, sub_end::DATE AS end_date
FROM measured_agreements
WHERE status IN ('Active', 'Expired') AND coalesce(trial_flag, 'N') = 'N'
