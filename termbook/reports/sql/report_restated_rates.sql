-- uses: agreement_rows
WITH restated(currency, rate) AS (VALUES ('GBP', 1.25), ('EUR', 1.04), ('USD', 1), ('CHF', 1.1))
SELECT currency, count(*) AS row_count, sum(annualized_usd)::DECIMAL(18,2) AS standard_usd,
       sum((trunc(rate * v * 120000)::BIGINT // term_tenths * 0.001)::DECIMAL(18,2))::DECIMAL(18,2)
           AS restated_usd,
       (restated_usd - standard_usd)::DECIMAL(18,2) AS difference_usd
FROM agreement_rows LEFT JOIN restated USING (currency)
WHERE bu_name = 'United Kingdom'
GROUP BY currency
