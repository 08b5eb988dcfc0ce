-- uses: all_unit_lines
SELECT * FROM all_unit_lines WHERE bu_name = 'United Kingdom'
