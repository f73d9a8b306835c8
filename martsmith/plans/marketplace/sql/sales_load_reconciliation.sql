-- uses: last_orders
WITH decided AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY i.order_id, order_item_id) > 1 THEN 'repeat'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN s.seller_id IS NULL THEN 'unknown_seller'
                WHEN purchased IS NULL OR purchased <= '1900-01-01' THEN 'bad_purchase_time'
                WHEN isfinite(price) AND isfinite(freight_value) THEN 'loaded'
                ELSE 'missing_amount' END AS decided_as,
           try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM mkt_order_items i
    LEFT JOIN last_orders o ON o.order_id = i.order_id
    LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id
    LEFT JOIN mkt_sellers s ON s.seller_id = i.seller_id
)
SELECT outcome, count(decided_as) AS row_count, coalesce(sum(price), 0)::DECIMAL(18, 2) AS price_total
FROM unnest(['repeat', 'unknown_order', 'unknown_customer', 'unknown_seller', 'bad_purchase_time',
             'missing_amount', 'loaded']) outcomes (outcome)
LEFT JOIN decided ON decided_as = outcome GROUP BY ALL
