-- uses: book
SELECT agreement_id, account_id,
       (end_date - greatest(start_date, DATE '2025-01-01') + 1)::INTEGER AS remaining_days,
       ((value_usd * 1000)::BIGINT * remaining_days // (end_date - start_date + 1) * 0.001)
           ::DECIMAL(18,2) AS remaining_usd,
       CASE WHEN multi_term_flag = 'Y' AND multi_term_end::DATE > end_date
            THEN multi_term_end::DATE - end_date ELSE 0 END::INTEGER AS later_days,
       ((annualized_usd * 1000)::BIGINT * later_days // 365 * 0.001)::DECIMAL(18,2) AS later_usd
FROM book
WHERE live AND start_date <= end_date
