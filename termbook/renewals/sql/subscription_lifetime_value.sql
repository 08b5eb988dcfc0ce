-- uses: book, renewal_chains
SELECT root_quote_id, count(*) AS agreement_count, max(depth) AS renewal_depth,
       min(start_date) AS first_start, max(end_date) AS last_end,
       coalesce(sum(value_usd), 0)::DECIMAL(18,2) AS lifetime_usd,
       first(annualized_usd ORDER BY depth, agreement_id DESC) AS first_usd,
       first(annualized_usd ORDER BY depth DESC, agreement_id DESC) AS latest_usd,
       bool_or(live) AS live
FROM book JOIN renewal_chains ON quote_id = origin_quote_id
WHERE NOT circular
GROUP BY ALL
