-- uses: agreement_upsert
WITH agreement AS (SELECT * EXCLUDE (last_change_id) FROM agreement_upsert)
SELECT * FROM ($report_agreement_level)
