-- uses: renewal_book, contacts
WITH newest_contacts AS (
    SELECT * FROM contacts QUALIFY contact_id = max(contact_id) OVER (PARTITION BY person_id)
)
SELECT agreement_id, employee_id AS owner_id,
       row_number() OVER (PARTITION BY employee_id
                          ORDER BY end_date, annualized_usd DESC NULLS LAST, agreement_id) AS call_order,
       account_id, end_date, annualized_usd, email AS contact_email, phone AS contact_phone
FROM renewal_book
JOIN (SELECT agreement_id, person_id FROM agreement) USING (agreement_id)
LEFT JOIN customer_account USING (account_id)
LEFT JOIN sales_position USING (position_id)
LEFT JOIN newest_contacts USING (person_id)
WHERE live AND quote_count = 0 AND end_date <= DATE '2025-06-30'
