-- uses: measured_quotes
SELECT *, count(*) OVER (PARTITION BY origin_quote_id) AS quote_count
FROM measured_quotes
QUALIFY row_number() OVER (PARTITION BY origin_quote_id
                           ORDER BY created_at DESC NULLS LAST, quote_id DESC) = 1
