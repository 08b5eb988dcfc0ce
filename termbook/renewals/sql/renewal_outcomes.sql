-- uses: book
WITH candidates AS (
    SELECT g.agreement_id, g.account_id, g.end_date, g.annualized_usd, q.quote_id,
           s.agreement_id AS successor_id, s.annualized_usd AS successor_usd, s.start_date
    FROM book g
    LEFT JOIN sales_quote q ON q.origin_quote_id = g.origin_quote_id
    LEFT JOIN book s ON s.origin_quote_id = q.quote_id AND s.agreement_id <> g.agreement_id
    WHERE g.end_date < DATE '2025-01-01'
)
SELECT agreement_id, account_id, end_date, annualized_usd,
       CASE WHEN successor_id IS NOT NULL THEN 'renewed'
            WHEN quote_id IS NOT NULL THEN 'lost' ELSE 'unquoted' END AS outcome,
       successor_id, successor_usd, (start_date - end_date - 1)::INTEGER AS gap_days
FROM candidates
QUALIFY row_number() OVER (PARTITION BY agreement_id
                           ORDER BY start_date NULLS LAST, successor_id DESC NULLS LAST) = 1
