SELECT quote_id, agreement_id, created_at, (sub_start::DATE - created_at::DATE)::INTEGER AS days_to_start
FROM sales_quote q
LEFT JOIN agreement g
    ON g.origin_quote_id = q.quote_id AND sub_start BETWEEN created_at AND created_at + INTERVAL 180 DAY
WHERE q.origin_quote_id IS NOT NULL AND created_at IS NOT NULL
