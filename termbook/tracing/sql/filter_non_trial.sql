-- uses: agreements
SELECT agreement_id, trial_flag FROM agreements WHERE coalesce(trial_flag, 'N') = 'N'
