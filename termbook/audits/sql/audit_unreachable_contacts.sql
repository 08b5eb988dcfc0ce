-- uses: booked
WITH emails AS (SELECT contact_id, person_id, nullif(trim(email, ' '), '') AS email FROM contact)
SELECT agreement_id, account_id, end_date,
       CASE WHEN count(contact_id) = 0 THEN 'no_contact'
            WHEN count(email) = 0 THEN 'no_email' ELSE 'bad_email' END AS finding
FROM booked LEFT JOIN emails USING (person_id)
WHERE live
GROUP BY agreement_id, account_id, end_date
HAVING count(*) FILTER (email LIKE '_%@_%._%' AND email NOT LIKE '% %' AND email NOT LIKE '%@%@%') = 0
