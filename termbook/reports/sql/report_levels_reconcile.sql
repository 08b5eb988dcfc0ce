-- uses: report_agreement_level, report_product_level
WITH a AS (
    SELECT customer_code, agreement_key, count(*) AS n, sum(annualized_usd)::DECIMAL(18,2) AS usd
    FROM report_agreement_level GROUP BY ALL
), p AS (
    SELECT customer_code, agreement_key, count(*) AS n, sum(annualized_usd)::DECIMAL(18,2) AS usd
    FROM report_product_level GROUP BY ALL
)
SELECT a.customer_code, a.agreement_key, a.n AS agreement_rows, p.n AS product_rows,
       a.usd AS agreement_usd, p.usd AS product_usd, (p.usd - a.usd)::DECIMAL(18,2) AS rounding_gap
FROM a JOIN p ON a.customer_code IS NOT DISTINCT FROM p.customer_code
             AND a.agreement_key = p.agreement_key
