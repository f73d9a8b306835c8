-- uses: delivered_orders, order_reviews
SELECT count(*) AS review_count,
       if(count(DISTINCT days_late) > 1, regr_intercept(review_score, days_late), NULL) AS intercept,
       if(count(DISTINCT days_late) > 1, regr_slope(review_score, days_late), NULL) AS slope,
       if(count(DISTINCT days_late) > 1 AND count(DISTINCT review_score) > 1, corr(review_score, days_late), NULL)
           AS correlation
FROM order_reviews JOIN delivered_orders USING (order_id) WHERE days_late IS NOT NULL AND review_score BETWEEN 1 AND 5
