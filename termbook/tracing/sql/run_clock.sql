SELECT agreement_id, sub_end, TIMESTAMP '2025-01-01' AS as_of, strftime(as_of, '%Y%m%d') AS run_stamp,
       sub_end > as_of AS ends_later
FROM agreement
