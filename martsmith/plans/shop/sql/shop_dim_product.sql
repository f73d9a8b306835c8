-- Without the surrogate key, whose values are free.
SELECT p.row_id AS product_id, p.product_name, b.brand_name, b.country_of_origin, c.category_name,
       parent.category_name AS parent_category_name,
       TIMESTAMP '2026-01-01' AS effective_start_date, NULL::TIMESTAMP AS effective_end_date, true AS is_current
FROM shop_records p
LEFT JOIN shop_records b ON b.source_table = 'brands' AND b.row_id = p.brand_id
LEFT JOIN shop_records c ON c.source_table = 'categories' AND c.row_id = p.category_id
LEFT JOIN shop_records parent ON parent.source_table = 'categories' AND parent.row_id = c.parent_category_id
WHERE p.source_table = 'products'
