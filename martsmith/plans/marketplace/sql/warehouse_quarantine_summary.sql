SELECT source_table, 'missing ' || array_to_string(lacking, ', ') AS reason, count(*) AS row_count
FROM (
    SELECT 'mkt_customers' AS source_table,
           [if(customer_zip_code_prefix IS NULL, 'customer_zip_code_prefix', NULL),
            if(customer_city IS NULL, 'customer_city', NULL),
            if(customer_state IS NULL, 'customer_state', NULL)] AS lacking
    FROM mkt_customers
    UNION ALL
    SELECT 'mkt_sellers', [if(seller_zip_code_prefix IS NULL, 'seller_zip_code_prefix', NULL),
                           if(seller_city IS NULL, 'seller_city', NULL), if(seller_state IS NULL, 'seller_state', NULL)]
    FROM mkt_sellers
    UNION ALL
    SELECT 'mkt_order_items', [if(isfinite(price), NULL, 'price'), if(isfinite(freight_value), NULL, 'freight_value')]
    FROM (SELECT DISTINCT * FROM mkt_order_items)
    UNION ALL
    SELECT 'mkt_payments', [if(payment_installments IS NULL, 'payment_installments', NULL),
                            if(isfinite(payment_value), NULL, 'payment_value')]
    FROM (SELECT DISTINCT * FROM mkt_payments)
    UNION ALL
    SELECT 'mkt_reviews', [if(review_score IS NULL, 'review_score', NULL)] FROM (SELECT DISTINCT * FROM mkt_reviews)
)
WHERE list_count(lacking) > 0 GROUP BY ALL
