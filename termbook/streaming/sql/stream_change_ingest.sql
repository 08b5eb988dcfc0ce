-- uses: changes
SELECT change_id, agreement_id, change_type, changed_at,
       (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay_seconds,
       delay_seconds > 86400 AS late
FROM changes
