-- uses: delivered_orders, sold_items
SELECT seller_id, count(*) AS delivered_orders, round(10000 * sum(on_time) / count(*)) / 100 AS on_time_pct,
       avg(days_to_customer) AS avg_delivery_days
FROM (SELECT DISTINCT order_id, seller_id FROM sold_items) JOIN delivered_orders USING (order_id) GROUP BY ALL
