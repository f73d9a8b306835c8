-- uses: sold_items, product_versions
SELECT s.* EXCLUDE (product_id), coalesce(v.product_id, 'UNKNOWN') AS product_id,
       coalesce(v.product_category_name_english, 'UNKNOWN') AS category,
       coalesce(v.effective_from_date, DATE '2016-01-01') AS product_from_date
FROM sold_items s
LEFT JOIN product_versions v ON v.product_id = s.product_id
 AND s.purchased::DATE BETWEEN v.effective_from_date AND coalesce(v.effective_to_date, DATE '9999-12-31')
