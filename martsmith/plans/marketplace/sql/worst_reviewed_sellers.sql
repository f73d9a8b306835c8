-- uses: order_reviews, sold_items
SELECT seller_id, count(*) AS review_count, round(100 * sum(review_score) / count(*)) / 100 AS avg_score,
       count(DISTINCT order_id) AS orders_fulfilled
FROM order_reviews JOIN sold_items USING (order_id)
GROUP BY ALL HAVING count(*) >= 5 ORDER BY avg_score, seller_id LIMIT 10
