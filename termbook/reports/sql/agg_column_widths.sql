-- uses: report_columns, report_cells
SELECT sheet, column_name,
       (5 + greatest(length(label), max(
           CASE WHEN cell IS NULL THEN 0
                WHEN column_name IN ('multi_term_end', 'sub_start', 'sub_end') THEN 19
                WHEN (is_money OR column_name IN ('term_months', 'aar_pct'))
                     AND TRY_CAST(cell AS DOUBLE) = 0 THEN 0
                ELSE length(cell) END)))::INTEGER AS width
FROM report_columns LEFT JOIN report_cells USING (sheet, column_name)
GROUP BY sheet, column_name, label
