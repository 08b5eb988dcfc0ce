-- uses: renewal_book, contacts
WITH owners AS (
    SELECT contact_id AS owner_id, last_name AS owner_last_name, first_name AS owner_first_name,
           count(DISTINCT account_id) AS account_count, count(*) AS agreement_count,
           count(*) FILTER (quote_count > 0) AS quoted_count,
           coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS annualized_usd,
           coalesce(sum(annualized_renewal_usd), 0)::DECIMAL(18,2) AS annualized_renewal_usd
    FROM renewal_book
    LEFT JOIN customer_account USING (account_id)
    LEFT JOIN sales_position USING (position_id)
    LEFT JOIN contacts ON contact_id = employee_id
    WHERE live
    GROUP BY ALL
)
SELECT *, CASE WHEN owner_id IS NOT NULL
               THEN rank() OVER (PARTITION BY owner_id IS NULL ORDER BY annualized_usd DESC) END
              AS owner_rank
FROM owners
