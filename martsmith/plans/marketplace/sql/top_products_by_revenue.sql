-- uses: sold_products
SELECT product_id, category, count(*) AS items_sold, sum(price)::DECIMAL(18, 2) AS revenue
FROM sold_products GROUP BY ALL ORDER BY revenue DESC, product_id, category LIMIT 10
