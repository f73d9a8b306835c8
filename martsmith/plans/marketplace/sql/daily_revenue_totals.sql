-- uses: sold_items
SELECT purchased::DATE AS full_date, sum(price)::DECIMAL(18, 2) AS daily_revenue, count(*) AS items_sold
FROM sold_items WHERE year(purchased) BETWEEN 2016 AND 2020 GROUP BY ALL
