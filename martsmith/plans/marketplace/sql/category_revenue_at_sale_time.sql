-- uses: sold_products
SELECT year(purchased)::INT AS year, month(purchased)::INT AS month, monthname(purchased) AS month_name,
       category AS category_at_sale_time, sum(price)::DECIMAL(18, 2) AS revenue
FROM sold_products WHERE category = 'Health & Beauty' AND year(purchased) BETWEEN 2016 AND 2020 GROUP BY ALL
