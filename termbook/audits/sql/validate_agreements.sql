-- uses: measured_agreements
WITH checked AS (
    SELECT agreement_id,
           agreement_num IS NULL OR revision IS NULL AS missing_key,
           sub_start IS NULL OR sub_end IS NULL AS missing_date,
           term_months = 0 AS zero_term,
           term_months < 0 AS negative_term,
           total_value IS NULL AS missing_total,
           coalesce(currency, '') NOT IN ('GBP', 'EUR', 'USD') AS unknown_currency,
           trial_flag NOT IN ('Y', 'N') AS bad_trial_flag
    FROM measured_agreements
)
SELECT agreement_id, failed_rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (agreement_id)) INTO NAME failed_rule VALUE fails)
WHERE fails
