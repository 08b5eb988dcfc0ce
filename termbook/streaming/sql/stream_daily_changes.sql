-- uses: changes
SELECT changed_at::DATE AS change_day, change_type, count(*) AS change_count,
       count(DISTINCT agreement_id) AS agreement_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count,
       max(received_at) AS last_received
FROM changes
GROUP BY ALL
