-- Agreements with empty text as null.
SELECT * REPLACE (
    nullif(agreement_num, '') AS agreement_num, nullif(multi_term_flag, '') AS multi_term_flag,
    nullif(term_type, '') AS term_type, nullif(currency, '') AS currency,
    nullif(trial_flag, '') AS trial_flag, nullif(status, '') AS status)
FROM agreement
