-- uses: sold_items
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
       sum(price + freight_value)::DECIMAL(18, 2) AS lifetime_value, sum(price)::DECIMAL(18, 2) AS total_product_spend,
       (round((100 * sum(price + freight_value))::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_order_value
FROM sold_items GROUP BY ALL
