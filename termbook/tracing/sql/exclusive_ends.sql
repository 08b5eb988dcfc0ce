SELECT agreement_id, sub_end, sub_end + INTERVAL 1 DAY AS exclusive_end FROM agreement
