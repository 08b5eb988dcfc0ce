-- uses: agreements, changes
WITH states AS (
    SELECT agreement_id, changed_at, change_type IS NOT DISTINCT FROM 'D' AS deleted,
           account_id, status, sub_end, total_value
    FROM (SELECT * FROM agreements UNION ALL BY NAME SELECT * FROM changes)
    QUALIFY row_number() OVER (PARTITION BY agreement_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY agreement_id ORDER BY changed_at NULLS FIRST)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_time
         OR (account_id, status, sub_end, total_value)
            IS DISTINCT FROM lag((account_id, status, sub_end, total_value)) OVER in_time
)
SELECT agreement_id, (count(*) FILTER (NOT deleted) OVER by_turn)::INTEGER AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER by_turn AS valid_to,
       account_id, status, sub_end, total_value
FROM turns
WINDOW by_turn AS (PARTITION BY agreement_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT deleted
