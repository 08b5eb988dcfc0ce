-- uses: accounts
SELECT account_id, customer_code, bu_name FROM accounts WHERE bu_name = 'United Kingdom'
