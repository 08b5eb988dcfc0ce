-- The length of every term that occurs. Amounts are divided by term_tenths, as integers and cut to
-- thousandths before they are rounded, because DuckDB divides decimals in floating point.
WITH terms AS (
    SELECT sub_start AS term_start, sub_end AS term_end FROM agreement
    UNION SELECT renewal_start, renewal_end FROM sales_quote
    UNION SELECT sub_start, sub_end FROM agreement_change
), measured AS (
    SELECT *, term_start AS s, term_end + INTERVAL 1 DAY AS e, 31 * 86400000000::HUGEINT AS month_length,
           ((year(e) - year(s)) * 12 + month(e) - month(s)) * month_length
           + CASE WHEN day(e) = day(s) OR (e::DATE = last_day(e) AND s::DATE = last_day(s)) THEN 0
                  ELSE epoch_us(e) - epoch_us(date_trunc('month', e))
                       - epoch_us(s) + epoch_us(date_trunc('month', s)) END AS length,
           sign(length) * ((20 * abs(length) + month_length) // (2 * month_length)) AS tenths
    FROM terms
)
SELECT term_start, term_end, TRY_CAST(tenths::BIGINT * 0.1 AS DECIMAL(5,1)) AS term_months,
       nullif(tenths::BIGINT, 0) AS term_tenths
FROM measured
WHERE abs(tenths) < 100000
