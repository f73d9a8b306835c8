SELECT 20260101 AS date_key, row_id AS product_id, stock_quantity, min_stock_level,
       coalesce(stock_quantity <= min_stock_level, false) AS is_below_min_stock
FROM shop_records WHERE source_table = 'products'
