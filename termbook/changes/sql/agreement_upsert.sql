-- uses: agreements, changes
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id AS last_change_id
FROM (SELECT * FROM agreements UNION ALL BY NAME SELECT * FROM changes)
QUALIFY row_number() OVER (PARTITION BY agreement_id
                           ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'D'
