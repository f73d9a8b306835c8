-- uses: order_reviews
SELECT year(created)::INT AS year, month(created)::INT AS month, monthname(created) AS month_name,
       count(*) AS review_count, round(100 * sum(review_score) / count(*)) / 100 AS avg_score,
       round(10000 * count(*) FILTER (review_score >= 4) / count(*)) / 100 AS positive_pct
FROM order_reviews WHERE year(created) BETWEEN 2016 AND 2020 GROUP BY ALL
