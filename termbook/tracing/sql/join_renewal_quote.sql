SELECT agreement_id, quote_id, renewal_start, renewal_end
FROM agreement LEFT JOIN sales_quote USING (origin_quote_id)
