-- uses: report_product_level
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(value|commitment|doc|usd)$')),
       if(COLUMNS('_(value|commitment|doc|usd)$') = 0, '-',
          format('{:,}', round(COLUMNS('_(value|commitment|doc|usd)$'))::BIGINT))
FROM report_product_level
