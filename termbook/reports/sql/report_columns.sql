-- The columns of both reports, with their positions and headings.
WITH layout(place, column_name, label, in_both) AS (VALUES
    (1, 'customer_code', 'Customer', true),
    (2, 'customer_name', 'Customer Name', true),
    (3, 'subclass', 'Subclass', true),
    (4, 'secondary_subclass', 'Secondary Subclass', true),
    (5, 'owner_last_name', 'Last Name', true),
    (6, 'owner_first_name', 'First Name', true),
    (7, 'owner_job_title', 'Position', false),
    (8, 'agreement_key', 'Agreement', true),
    (9, 'multi_term_flag', 'MYD', true),
    (10, 'multi_term_end', 'MYD End', true),
    (11, 'sub_start', 'Sub Start', true),
    (12, 'sub_end', 'Sub End', true),
    (13, 'contact_last_name', 'Contact Last Name', true),
    (14, 'contact_first_name', 'Contact First Name', true),
    (15, 'contact_email', 'Contact Email', true),
    (16, 'contact_phone', 'Contact Phone', true),
    (17, 'term_months', 'Length', true),
    (18, 'term_type', 'Term', true),
    (19, 'aar_pct', 'AAR%', true),
    (20, 'order_type', 'Order Type', true),
    (21, 'product_code', 'Product PGUID', false),
    (22, 'product_name', 'Product Name', false),
    (23, 'product_class', 'Product Class', false),
    (24, 'gtm_type', 'GTM Type', false),
    (25, 'item_type', 'Item Type', false),
    (26, 'package_level', 'Package Level', false),
    (27, 'product_type', 'Product Type', false),
    (28, 'currency', 'FX', true),
    (29, 'total_value', 'Total Agreement Value', true),
    (30, 'monthly_commitment', 'Monthly Commitment', true),
    (31, 'value_doc', 'Value (Doc)', true),
    (32, 'annualized_doc', 'Annualized (Doc)', true),
    (33, 'renewal_doc', 'Renewal (Doc)', true),
    (34, 'annualized_renewal_doc', 'Annualized Renewal (Doc)', true),
    (35, 'value_usd', 'Value (USD)', true),
    (36, 'annualized_usd', 'Annualized (USD)', true),
    (37, 'renewal_usd', 'Renewal (USD)', true),
    (38, 'annualized_renewal_usd', 'Annualized Renewal (USD)', true)
)
SELECT 'Product Level' AS sheet, 1 AS sheet_position, place AS column_position, column_name, label,
       place > 28 AS is_money
FROM layout
UNION ALL
SELECT 'Agreement Level', 2, (row_number() OVER (ORDER BY place))::INTEGER, column_name, label,
       place > 28
FROM layout
WHERE in_both
