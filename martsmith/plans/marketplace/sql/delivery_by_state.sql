-- uses: delivered_orders, zip_places
SELECT coalesce(p.state, 'Unknown') AS state, count(*) AS order_count,
       round(10000 * sum(on_time) / count(*)) / 100 AS on_time_pct, avg(days_to_customer) AS avg_delivery_days
FROM delivered_orders LEFT JOIN zip_places p ON zip = customer_zip_code_prefix
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
