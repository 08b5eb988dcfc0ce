SELECT agreement_id, status FROM agreement WHERE status = 'Active'
