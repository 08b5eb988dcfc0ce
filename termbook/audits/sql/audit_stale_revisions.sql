SELECT agreement_id, agreement_num, revision,
       first(agreement_id) OVER newest_first AS newest_id,
       first(revision) OVER newest_first AS newest_revision,
       if(revision IS NOT DISTINCT FROM newest_revision, 'entered_twice', 'older_revision') AS finding
FROM agreement
WHERE agreement_num <> ''
WINDOW newest_first AS (PARTITION BY agreement_num ORDER BY revision DESC NULLS LAST, agreement_id DESC)
QUALIFY status = 'Active' AND agreement_id <> newest_id
