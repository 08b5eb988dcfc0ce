-- uses: agreements, changes
SELECT change_id, agreement_id, changed_at, if(change_type = 'D', 'Deleted', s.status) AS alert,
       lag(s.account_id) OVER in_time AS account_id, lag(s.currency) OVER in_time AS currency,
       lag(s.total_value) OVER in_time AS total_value
FROM (SELECT * FROM agreements UNION ALL BY NAME SELECT * FROM changes) AS s
WINDOW in_time AS (PARTITION BY agreement_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY lag(s.status) OVER in_time = 'Active' AND lag(change_type) OVER in_time IS DISTINCT FROM 'D'
    AND (change_type = 'D' OR s.status IN ('Cancelled', 'Suspended'))
