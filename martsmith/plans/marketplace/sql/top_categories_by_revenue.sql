-- uses: sold_products
SELECT category, count(DISTINCT order_id) AS order_count, count(*) AS items_sold,
       sum(price)::DECIMAL(18, 2) AS total_revenue,
       round((1000000 * sum(price))::BIGINT / nullif((100 * sum(sum(price)) OVER ())::BIGINT, 0)) / 100 AS revenue_pct
FROM sold_products GROUP BY category ORDER BY total_revenue DESC, category LIMIT 10
