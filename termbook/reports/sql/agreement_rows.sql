-- uses: all_unit_lines
WITH lines AS (SELECT * FROM all_unit_lines)
SELECT * FROM ($summed_lines)
