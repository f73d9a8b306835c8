-- The fact keys and source times that a run sees, for runs on two earlier days and on all rows.
-- uses: order_states, scored_reviews, qualified_leads
WITH runs (cutoff) AS (VALUES (DATE '2018-01-01'), (DATE '2018-07-01'), (DATE 'infinity')),
seen_orders AS (
    SELECT o.* FROM (
        SELECT * FROM runs JOIN order_states ON received_at < cutoff
        QUALIFY row_number() OVER (PARTITION BY cutoff, order_id ORDER BY received_at DESC) = 1
    ) o JOIN mkt_customers c ON c.customer_id = o.customer_id AND c.received_at < o.cutoff
)
SELECT cutoff, 'fact_sales' AS table_name, [o.order_id, order_item_id::VARCHAR] AS fact_key, purchased AS source_time
FROM seen_orders o JOIN mkt_order_items i ON i.order_id = o.order_id AND i.received_at < cutoff
WHERE isfinite(price) AND isfinite(freight_value) AND seller_id IN (SELECT seller_id FROM mkt_sellers)
UNION
SELECT cutoff, 'fact_fulfillment', [order_id], purchased FROM seen_orders WHERE order_status NOT IN ('canceled', 'created')
UNION
SELECT cutoff, 'fact_payments', [o.order_id, payment_sequential::VARCHAR], purchased
FROM seen_orders o JOIN mkt_payments p ON p.order_id = o.order_id AND p.received_at < cutoff
WHERE payment_installments IS NOT NULL AND isfinite(payment_value)
UNION
SELECT cutoff, 'fact_reviews', [review_id, o.order_id], created
FROM seen_orders o JOIN scored_reviews r ON r.order_id = o.order_id AND r.received_at < cutoff
UNION
SELECT cutoff, 'fact_leads', [mql_id], first_contact_date::TIMESTAMP FROM runs JOIN qualified_leads ON received_at < cutoff
