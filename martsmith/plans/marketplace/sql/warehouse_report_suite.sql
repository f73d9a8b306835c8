-- uses: monthly_revenue, daily_revenue_moving_average, top_customers_by_value
-- uses: customer_frequency_segments, top_categories_by_revenue, top_products_by_revenue
-- uses: category_revenue_at_sale_time, monthly_delivery_performance, delivery_by_state
-- uses: payment_type_usage, card_installment_distribution, monthly_review_scores
-- uses: review_score_distribution, worst_reviewed_sellers, delay_vs_review_score
-- uses: lead_conversion_by_origin, revenue_by_lead_origin, sales_cycle_by_segment
SELECT 'monthly_revenue' AS report_name, year || '/' || month AS row_key, total_revenue::DOUBLE AS headline_value
FROM monthly_revenue
UNION ALL SELECT 'daily_revenue_moving_average', full_date::VARCHAR, moving_avg_7d
FROM daily_revenue_moving_average
UNION ALL SELECT 'top_customers_by_value', customer_unique_id::VARCHAR, lifetime_value
FROM top_customers_by_value
UNION ALL SELECT 'customer_frequency_segments', order_count_bucket::VARCHAR, total_revenue_in_bucket
FROM customer_frequency_segments
UNION ALL SELECT 'top_categories_by_revenue', category::VARCHAR, total_revenue
FROM top_categories_by_revenue
UNION ALL SELECT 'top_products_by_revenue', product_id || '/' || category, revenue
FROM top_products_by_revenue
UNION ALL SELECT 'category_revenue_at_sale_time', year || '/' || month, revenue
FROM category_revenue_at_sale_time
UNION ALL SELECT 'monthly_delivery_performance', year || '/' || month, on_time_pct
FROM monthly_delivery_performance
UNION ALL SELECT 'delivery_by_state', state::VARCHAR, on_time_pct
FROM delivery_by_state
UNION ALL SELECT 'payment_type_usage', payment_type_code::VARCHAR, total_amount
FROM payment_type_usage
UNION ALL SELECT 'card_installment_distribution', payment_installments::VARCHAR, total_value
FROM card_installment_distribution
UNION ALL SELECT 'monthly_review_scores', year || '/' || month, avg_score
FROM monthly_review_scores
UNION ALL SELECT 'review_score_distribution', review_score::VARCHAR, review_count
FROM review_score_distribution
UNION ALL SELECT 'worst_reviewed_sellers', seller_id::VARCHAR, avg_score
FROM worst_reviewed_sellers
UNION ALL SELECT 'delay_vs_review_score', delay_category::VARCHAR, avg_review_score
FROM delay_vs_review_score
UNION ALL SELECT 'lead_conversion_by_origin', origin::VARCHAR, conversion_pct
FROM lead_conversion_by_origin
UNION ALL SELECT 'revenue_by_lead_origin', origin::VARCHAR, total_revenue_generated
FROM revenue_by_lead_origin
UNION ALL SELECT 'sales_cycle_by_segment', business_segment::VARCHAR, avg_days_to_close
FROM sales_cycle_by_segment
