-- uses: delivered_orders, order_reviews
SELECT CASE WHEN days_late <= 0 THEN 'On time / Early' WHEN days_late BETWEEN 1 AND 5 THEN 'Late 1-5 days'
            WHEN days_late BETWEEN 6 AND 10 THEN 'Late 6-10 days' ELSE 'Late >10 days' END AS delay_category,
       count(*) AS review_count, round(100 * sum(review_score) / count(*)) / 100 AS avg_review_score,
       round(10 * sum(days_late) / count(days_late)) / 10 AS avg_days_late
FROM order_reviews JOIN delivered_orders USING (order_id) GROUP BY ALL
