-- uses: report_lines, latest_quotes
WITH newest AS (
    SELECT agreement_id FROM report_lines
    QUALIFY agreement_num IS NULL OR rank() OVER (
        PARTITION BY agreement_num ORDER BY revision DESC NULLS LAST, agreement_id DESC) = 1
), kept AS (
    SELECT * FROM report_lines
    WHERE agreement_id IN (SELECT agreement_id FROM newest)
      AND contact_id IN (SELECT max(contact_id) FROM contact GROUP BY person_id)
      AND (quote_id IS NULL OR quote_id IN (SELECT quote_id FROM latest_quotes))
), lines AS (
    SELECT * REPLACE (
        if(row_number() OVER (PARTITION BY agreement_id, order_item_id) = 1, line_value, NULL)
            AS line_value,
        if(row_number() OVER (PARTITION BY agreement_id, quote_item_id) = 1, renewal_value, NULL)
            AS renewal_value)
    FROM kept
)
SELECT * EXCLUDE (bu_name, agreement_num, revision, renewal_start, renewal_end, renewal_months,
                  term_tenths, fx, line_count, v, r)
FROM ($summed_lines)
