-- uses: measured_agreements
SELECT agreement_id, term_months, (term_tenths * 0.1)::DECIMAL(5,1) AS divisor FROM measured_agreements
