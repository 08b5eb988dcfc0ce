-- uses: agreement_rows
SELECT * EXCLUDE (agreement_num, revision, renewal_start, renewal_end, renewal_months, term_tenths,
                  fx, line_count, v, r)
FROM agreement_rows
