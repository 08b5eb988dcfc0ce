-- uses: book_lines
WITH held AS (
    SELECT DISTINCT agreement_id, product_id, account_id, start_date, end_date
    FROM book_lines WHERE start_date <= end_date
), common AS (
    SELECT a.agreement_id, a.product_id, a.account_id,
           greatest(a.start_date, b.start_date) AS first_day, least(a.end_date, b.end_date) AS last_day
    FROM held a JOIN held b USING (account_id, product_id)
    WHERE a.agreement_id <> b.agreement_id AND first_day <= last_day
), reached AS (
    SELECT *, max(last_day) OVER (PARTITION BY agreement_id, product_id ORDER BY first_day
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS counted_to
    FROM common
)
SELECT agreement_id, product_id, account_id, count(*) AS overlap_count,
       sum(greatest(last_day - greatest(first_day - 1, counted_to), 0))::INTEGER AS overlap_days
FROM reached
GROUP BY ALL
