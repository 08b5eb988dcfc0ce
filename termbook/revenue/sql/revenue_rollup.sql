-- uses: book, accounts
SELECT (3 - grouping(bu_name) - grouping(subclass) - grouping(secondary_subclass))::INTEGER AS depth,
       bu_name, subclass, secondary_subclass, count(*) AS agreement_count,
       count(DISTINCT account_id) AS account_count,
       coalesce(sum(annualized_usd), 0)::DECIMAL(18,2) AS annualized_usd
FROM book LEFT JOIN accounts USING (account_id)
WHERE live
GROUP BY ROLLUP (bu_name, subclass, secondary_subclass)
HAVING count(*) > 0
