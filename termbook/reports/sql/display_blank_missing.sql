-- uses: report_agreement_level
SELECT * REPLACE (coalesce(strftime(multi_term_end, '%d-%b-%y'), '') AS multi_term_end,
                  strftime(sub_start, '%d-%b-%y') AS sub_start,
                  strftime(sub_end, '%d-%b-%y') AS sub_end)
FROM report_agreement_level
