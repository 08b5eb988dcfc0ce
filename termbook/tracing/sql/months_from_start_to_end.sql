WITH measured AS (
    SELECT agreement_id, sub_start AS s, sub_end AS e, 31 * 86400::HUGEINT AS month_length,
           (((year(e) - year(s)) * 12 + month(e) - month(s)) * month_length * 1000000
            + CASE WHEN day(e) = day(s) OR (e::DATE = last_day(e) AND s::DATE = last_day(s)) THEN 0
                   ELSE epoch_us(e) - epoch_us(date_trunc('month', e))
                        - epoch_us(s) + epoch_us(date_trunc('month', s)) END) // 1000000 AS seconds
    FROM agreement
)
SELECT agreement_id, s AS sub_start, e AS sub_end,
       ((seconds * 1000000000 // month_length)::BIGINT * 0.000000001)::DECIMAL(15,8) AS months
FROM measured
