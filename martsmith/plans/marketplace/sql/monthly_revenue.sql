-- uses: sold_items
SELECT year(purchased)::INT AS year, month(purchased)::INT AS month, monthname(purchased) AS month_name,
       sum(price)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT order_id) AS order_count, count(*) AS items_sold
FROM sold_items WHERE year(purchased) BETWEEN 2016 AND 2020 GROUP BY ALL
