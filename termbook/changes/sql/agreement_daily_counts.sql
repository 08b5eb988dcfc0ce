-- uses: agreement_history
SELECT midnight::DATE AS as_of_date, status, count(*) AS agreement_count,
       count(*) FILTER (sub_end > midnight) AS running_count,
       count(DISTINCT account_id) FILTER (sub_end > midnight) AS running_accounts
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS days(midnight)
JOIN agreement_history
    ON midnight >= coalesce(valid_from, '-infinity') AND midnight < coalesce(valid_to, 'infinity')
GROUP BY ALL
