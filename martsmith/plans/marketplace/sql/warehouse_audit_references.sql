-- After a correct load only dates outside the calendar and reviews of unfulfilled orders point to nothing.
-- uses: warehouse_initial_load
SELECT table_name, column_name, row_count AS rows_checked, violations::BIGINT AS violations
FROM warehouse_initial_load JOIN (
    SELECT 'fact_sales' AS table_name, 'purchase_date_key' AS column_name, count(*) AS violations
    FROM sold_items WHERE year(purchased) NOT BETWEEN 2016 AND 2020
    UNION ALL SELECT 'fact_fulfillment', 'purchase_date_key', count(*)
    FROM fact_fulfillment_load WHERE purchase_date_key NOT BETWEEN 20160101 AND 20201231
    UNION ALL SELECT 'fact_leads', 'first_contact_date_key', count(*)
    FROM contacted_leads WHERE year(first_contact_date) NOT BETWEEN 2016 AND 2020
    UNION ALL SELECT 'fact_reviews', 'order_id', count(*) FROM order_reviews ANTI JOIN fact_fulfillment_load USING (order_id)
    UNION ALL SELECT 'fact_sales',
        unnest(['customer_key', 'seller_key', 'product_key', 'origin_location_key', 'destination_location_key']), 0
    UNION ALL SELECT 'fact_fulfillment', unnest(['customer_key', 'destination_location_key']), 0
    UNION ALL SELECT 'fact_payments', unnest(['customer_key', 'payment_type_key']), 0
    UNION ALL SELECT 'fact_reviews', 'customer_key', 0
    UNION ALL SELECT 'fact_leads', 'lead_key', 0
) USING (table_name)
