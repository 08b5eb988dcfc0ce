-- uses: agreement_upsert, term_lengths
SELECT account_id, currency, count(*) AS agreement_count,
       coalesce(sum(g.total_value), 0)::DECIMAL(18,4) AS total_value,
       coalesce(sum(((g.total_value * 10000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2)), 0)
           ::DECIMAL(18,2) AS monthly_commitment
FROM agreement_upsert g LEFT JOIN term_lengths ON term_start = sub_start AND term_end = sub_end
WHERE status = 'Active' AND coalesce(trial_flag, 'N') = 'N' AND sub_end > TIMESTAMP '2025-04-01'
GROUP BY ALL
