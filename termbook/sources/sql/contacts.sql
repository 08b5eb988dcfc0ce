-- Contacts with empty text as null.
SELECT contact_id, person_id, nullif(COLUMNS(* EXCLUDE (contact_id, person_id)), '') FROM contact
