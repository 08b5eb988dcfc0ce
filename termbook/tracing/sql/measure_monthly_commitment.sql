-- uses: measured_agreements
SELECT agreement_id, total_value, term_months,
       ((total_value * 10000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2) AS monthly_commitment
FROM measured_agreements
