SELECT * FROM (
    SELECT 'mkt_orders' AS table_name, order_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM mkt_orders t GROUP BY order_id
    UNION ALL SELECT 'mkt_reviews', review_id, count(*), count(DISTINCT t) FROM mkt_reviews t GROUP BY review_id
    UNION ALL SELECT 'mkt_order_items', order_id || '/' || order_item_id, count(*), count(DISTINCT t)
    FROM mkt_order_items t GROUP BY order_id, order_item_id
    UNION ALL SELECT 'mkt_payments', order_id || '/' || payment_sequential, count(*), count(DISTINCT t)
    FROM mkt_payments t GROUP BY order_id, payment_sequential
)
WHERE row_count > 1
