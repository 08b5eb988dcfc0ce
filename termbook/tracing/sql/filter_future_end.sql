SELECT agreement_id, sub_start, sub_end FROM agreement WHERE sub_end > TIMESTAMP '2025-01-01'
