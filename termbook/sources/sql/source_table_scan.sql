WITH counts AS (
    SELECT 'agreement' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM agreement
    UNION ALL BY NAME SELECT 'customer_account' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM customer_account
    UNION ALL BY NAME SELECT 'business_unit' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM business_unit
    UNION ALL BY NAME SELECT 'sales_position' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM sales_position
    UNION ALL BY NAME SELECT 'contact' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM contact
    UNION ALL BY NAME SELECT 'sales_order' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM sales_order
    UNION ALL BY NAME SELECT 'order_item' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM order_item
    UNION ALL BY NAME SELECT 'product' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM product
    UNION ALL BY NAME SELECT 'sales_quote' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM sales_quote
    UNION ALL BY NAME SELECT 'quote_item' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM quote_item
)
SELECT table_name, column_name, n[1] AS row_count, n[1] - n[3] AS null_count,
       n[2] - n[3] AS emptied_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE n)
