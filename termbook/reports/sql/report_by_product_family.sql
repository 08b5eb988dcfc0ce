-- uses: report_product_level, source_csv_lookup
WITH families AS (
    SELECT product_code, product_family FROM source_csv_lookup
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY record_id) = 1
)
SELECT product_family, count(*) AS line_count, count(DISTINCT product_code) AS product_count,
       sum(annualized_usd)::DECIMAL(18,2) AS annualized_usd,
       sum(annualized_renewal_usd)::DECIMAL(18,2) AS annualized_renewal_usd
FROM report_product_level LEFT JOIN families USING (product_code)
GROUP BY ALL
