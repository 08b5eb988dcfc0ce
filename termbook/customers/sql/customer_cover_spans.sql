-- uses: booked
WITH terms AS (
    SELECT account_id, start_date, end_date FROM booked
    WHERE account_id IS NOT NULL AND start_date <= end_date
), openings AS (
    SELECT DISTINCT account_id, start_date AS span_start FROM terms t
    WHERE NOT EXISTS (FROM terms o WHERE o.account_id = t.account_id
                                     AND t.start_date - 1 BETWEEN o.start_date AND o.end_date)
), spans AS (
    SELECT t.account_id, span_start, max(end_date) AS span_end, count(*) AS agreement_count
    FROM terms t ASOF JOIN openings o ON o.account_id = t.account_id AND start_date >= span_start
    GROUP BY ALL
)
SELECT *, (span_start - lag(span_end) OVER (PARTITION BY account_id ORDER BY span_start) - 1)::INTEGER
              AS lapse_days
FROM spans
