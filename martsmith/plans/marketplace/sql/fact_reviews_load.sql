-- uses: order_reviews, dim_review_comment_load
SELECT review_id, order_id, customer_unique_id, strftime(created, '%Y%m%d')::INT AS review_creation_date_key,
       coalesce(strftime(answered, '%Y%m%d')::INT, -1) AS review_answer_date_key, review_score, c.*
FROM order_reviews r
JOIN dim_review_comment_load c ON c.review_comment_title IS NOT DISTINCT FROM r.review_comment_title
 AND c.review_comment_message IS NOT DISTINCT FROM r.review_comment_message
