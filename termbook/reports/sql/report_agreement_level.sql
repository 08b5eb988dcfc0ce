-- uses: report_all_units
SELECT * EXCLUDE (bu_name) FROM report_all_units WHERE bu_name = 'United Kingdom'
