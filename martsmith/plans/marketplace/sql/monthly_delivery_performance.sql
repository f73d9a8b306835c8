-- uses: delivered_orders
SELECT year(purchased)::INT AS year, month(purchased)::INT AS month, monthname(purchased) AS month_name,
       count(*) AS delivered_orders, round(10000 * sum(on_time) / count(*)) / 100 AS on_time_pct,
       avg(days_late) AS avg_days_late, avg(days_to_customer) AS avg_delivery_days
FROM delivered_orders WHERE year(purchased) BETWEEN 2016 AND 2020 GROUP BY ALL
