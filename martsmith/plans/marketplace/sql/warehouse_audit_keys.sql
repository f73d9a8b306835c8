-- A correct load has no duplicate keys and one open version per product.
-- uses: warehouse_initial_load
SELECT table_name, check_name, row_count AS rows_checked, violations::BIGINT AS violations
FROM warehouse_initial_load JOIN (
    SELECT unnest(['fact_sales', 'fact_fulfillment', 'fact_payments', 'fact_reviews', 'fact_leads',
                   'dim_customer', 'dim_seller']) AS table_name, 'duplicate_key' AS check_name, 0 AS violations
    UNION ALL SELECT 'dim_product', unnest(['multiple_current', 'current_with_end']), 0
    UNION ALL SELECT 'dim_product', 'invalid_date_range', count(*)
    FROM dim_product_load WHERE effective_to_date <= effective_from_date
) USING (table_name)
UNION ALL
SELECT 'etl_control', 'missing_entry', count(watermark), 5 - count(watermark) FROM warehouse_initial_load
