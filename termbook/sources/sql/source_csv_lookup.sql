WITH records AS (
    SELECT record_id,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lookup_csv
    WHERE csv_text NOT IN ('', 'product_code,product_family,sort_order,weight,note')
      AND regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",]*),){1,5}')
)
SELECT record_id, fields[1] AS product_code, fields[2] AS product_family,
       CASE WHEN regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END
           AS sort_order,
       CASE WHEN regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?')
             AND isfinite(TRY_CAST(fields[4] AS DOUBLE)) THEN TRY_CAST(fields[4] AS DOUBLE) END AS weight,
       fields[5] AS note
FROM records
