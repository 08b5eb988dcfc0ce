-- uses: join_position, contacts
SELECT account_id, owner_id, last_name AS owner_last_name, first_name AS owner_first_name,
       job_title AS owner_job_title
FROM join_position JOIN contacts ON contact_id = owner_id
