-- uses: contacts
SELECT agreement_id, contact_id, last_name AS contact_last_name, first_name AS contact_first_name,
       email AS contact_email
FROM agreement JOIN contacts USING (person_id)
