-- uses: order_reviews
SELECT review_score, count(*) AS review_count, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage
FROM order_reviews GROUP BY review_score
