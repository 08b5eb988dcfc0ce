-- Products with empty text as null.
SELECT product_id, nullif(COLUMNS(* EXCLUDE (product_id)), '') FROM product
