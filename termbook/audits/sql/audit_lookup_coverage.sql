-- uses: book_lines, source_csv_lookup
WITH listed AS (
    SELECT product_code, list(DISTINCT coalesce(product_family, '')) AS families
    FROM source_csv_lookup GROUP BY ALL
)
SELECT product_code,
       CASE WHEN families IS NULL THEN 'unlisted'
            WHEN families = [''] THEN 'no_family'
            WHEN len(families) > 1 THEN 'conflicting' END AS finding,
       count(*) AS line_count, coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS annualized_usd
FROM book_lines LEFT JOIN listed USING (product_code)
WHERE live AND finding IS NOT NULL
GROUP BY ALL
