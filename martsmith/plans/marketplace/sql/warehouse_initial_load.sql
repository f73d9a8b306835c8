-- uses: dim_date_load, dim_payment_type_load, dim_location_load, dim_review_comment_load, dim_customer_load
-- uses: dim_seller_load, dim_lead_load, dim_product_load
-- uses: sold_items, fact_fulfillment_load, order_payments, order_reviews, contacted_leads
SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::TIMESTAMP AS watermark FROM dim_date_load
UNION ALL SELECT 'dim_payment_type', count(*), NULL FROM dim_payment_type_load
UNION ALL SELECT 'dim_location', count(*), NULL FROM dim_location_load
UNION ALL SELECT 'dim_review_comment', count(*), NULL FROM dim_review_comment_load
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer_load
UNION ALL SELECT 'dim_seller', count(*), NULL FROM dim_seller_load
UNION ALL SELECT 'dim_lead', count(*), NULL FROM dim_lead_load
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product_load
UNION ALL SELECT 'fact_sales', count(*), max(purchased) FROM sold_items
UNION ALL SELECT 'fact_fulfillment', count(*), max(purchased) FROM fact_fulfillment_load JOIN last_orders USING (order_id)
UNION ALL SELECT 'fact_payments', count(*), max(purchased) FROM order_payments
UNION ALL SELECT 'fact_reviews', count(*), max(created) FROM order_reviews
UNION ALL SELECT 'fact_leads', count(*), max(first_contact_date)::TIMESTAMP FROM contacted_leads
