-- uses: agreements
SELECT agreement_id, trial_flag, coalesce(trial_flag, 'N') AS effective_flag FROM agreements
