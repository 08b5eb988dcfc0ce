-- Every filled cell of both reports, as text.
-- uses: report_product_level, report_agreement_level
SELECT 'Product Level' AS sheet, *
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM report_product_level)
      ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'Agreement Level', *
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM report_agreement_level)
      ON COLUMNS(*) INTO NAME column_name VALUE cell)
