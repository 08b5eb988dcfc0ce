-- uses: book
WITH running AS (
    SELECT * FROM book WHERE live AND account_id IS NOT NULL AND annualized_usd > 0
), anchors AS (
    SELECT account_id, end_date AS common_end FROM running GROUP BY account_id, end_date
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY sum(annualized_usd) DESC, end_date DESC) = 1
)
SELECT agreement_id, account_id, end_date, common_end,
       (common_end - end_date)::INTEGER AS shift_days,
       ((annualized_usd * 1000)::BIGINT * shift_days // 365 * 0.001)::DECIMAL(18,2) AS shift_usd
FROM running JOIN anchors USING (account_id)
WHERE end_date <> common_end
