-- Without the surrogate key, whose values are free.
-- uses: product_versions
SELECT * FROM product_versions
UNION ALL BY NAME
SELECT 'UNKNOWN' AS product_id, 'UNKNOWN' AS product_category_name, 'UNKNOWN' AS product_category_name_english,
       DATE '2016-01-01' AS effective_from_date, false AS is_current, false AS dimensions_complete
