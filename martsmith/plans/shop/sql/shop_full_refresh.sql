SELECT 'dim_date' AS table_name, DATE '2030-12-31' - DATE '2024-01-01' + 1 AS row_count
UNION ALL SELECT 'dim_currency', count(*) FROM shop_records WHERE source_table = 'currencies'
UNION ALL SELECT 'dim_payment_method', count(*) + 1 FROM shop_records WHERE source_table = 'payment_methods'
UNION ALL SELECT 'dim_branch', count(*) FROM shop_records WHERE source_table = 'branches'
UNION ALL SELECT 'dim_customer', count(*) FROM shop_records WHERE source_table = 'users'
UNION ALL SELECT unnest(['dim_product', 'fact_inventory_snapshot']), count(*) FROM shop_records WHERE source_table = 'products'
UNION ALL SELECT 'fact_sales', count(*) FROM shop_records
WHERE source_table = 'order_items' AND order_id IN (SELECT row_id FROM shop_records WHERE source_table = 'orders')
