-- uses: accounts
SELECT agreement_id, account_id, customer_code, customer_name, subclass
FROM agreement JOIN accounts USING (account_id)
