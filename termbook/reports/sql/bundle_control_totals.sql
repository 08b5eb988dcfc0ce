-- uses: report_columns, report_cells, source_csv_lookup
WITH all_columns AS (
    SELECT * FROM report_columns
    UNION ALL
    SELECT 'Mapping', 3, place::INTEGER, name, name, false
    FROM unnest(['product_code', 'product_family', 'sort_order', 'weight', 'note'])
         WITH ORDINALITY AS header(name, place)
), all_cells AS (
    SELECT * FROM report_cells
    UNION ALL
    SELECT 'Mapping', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM source_csv_lookup)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
), sheets(sheet, row_count) AS (
    SELECT 'Product Level', count(*) FROM report_product_level
    UNION ALL SELECT 'Agreement Level', count(*) FROM report_agreement_level
    UNION ALL SELECT 'Mapping', count(*) FROM source_csv_lookup
)
SELECT '20250101_agreements' AS bundle, sheet, sheet_position, column_position, label, row_count,
       count(cell) AS filled_count,
       sum(CASE WHEN is_money THEN cell::DECIMAL(28,4) END)::DECIMAL(28,4) AS total
FROM all_columns JOIN sheets USING (sheet) LEFT JOIN all_cells USING (sheet, column_name)
GROUP BY ALL
