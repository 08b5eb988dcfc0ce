-- uses: measured_agreements
SELECT agreement_id, currency, fx::DECIMAL(9,6) AS fx FROM measured_agreements
