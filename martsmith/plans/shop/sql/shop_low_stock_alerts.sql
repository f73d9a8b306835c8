-- uses: shop_inventory_snapshot, shop_dim_product
SELECT DATE '2026-01-01' AS snapshot_date, product_id, product_name, category_name, stock_quantity, min_stock_level
FROM shop_inventory_snapshot JOIN shop_dim_product USING (product_id) WHERE is_below_min_stock
