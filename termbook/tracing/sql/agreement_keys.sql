-- uses: measured_agreements
SELECT agreement_id, agreement_num, revision, agreement_key FROM measured_agreements
