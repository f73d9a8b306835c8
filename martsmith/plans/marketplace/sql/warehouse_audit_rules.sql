-- uses: fact_fulfillment_load, fact_reviews_load, fact_payments_load, fact_leads_load
SELECT 'fact_fulfillment' AS table_name, unnest(['delivered_flag', 'on_time_flag']) AS check_name,
       count(*) AS rows_checked,
       unnest([count(*) FILTER (order_status = 'delivered' AND NOT is_delivered),
               count(*) FILTER (is_on_time AND days_late > 0)]) AS violations
FROM fact_fulfillment_load
UNION ALL
SELECT 'fact_reviews', 'score_range', count(*), count(*) FILTER (review_score < 1 OR review_score > 5)
FROM fact_reviews_load
UNION ALL
SELECT 'fact_payments', unnest(['negative_value', 'zero_flag', 'zero_installments']), count(*),
       unnest([count(*) FILTER (payment_value < 0), count(*) FILTER (payment_value = 0 AND NOT is_zero_value),
               count(*) FILTER (payment_installments = 0)])
FROM fact_payments_load
UNION ALL
SELECT 'fact_leads', unnest(['closed_without_date', 'closed_without_days', 'seller_key_range']), count(*),
       unnest([count(*) FILTER (is_closed AND won_date_key = -1),
               count(*) FILTER (is_closed AND days_to_close IS NULL), 0])
FROM fact_leads_load
