-- uses: agreements, accounts
SELECT bu_name, status, currency, count(*) AS agreement_count,
       sum(total_value)::DECIMAL(28,4) AS total_value, max(sub_end) AS last_end
FROM agreements JOIN accounts USING (account_id)
WHERE bu_id IN (SELECT bu_id FROM business_unit)
GROUP BY ALL
