-- uses: measured_agreements, measured_quotes
SELECT 'agreement' AS kind, agreement_id AS source_id, term_months FROM measured_agreements
UNION ALL
SELECT 'quote', quote_id, renewal_months FROM measured_quotes
