-- Without the surrogate key, whose values are free.
SELECT review_comment_title, review_comment_message,
       concat(review_comment_title, review_comment_message) != '' AS has_comment
FROM mkt_reviews
WHERE review_comment_title IS DISTINCT FROM 'Unknown' OR review_comment_message IS DISTINCT FROM 'No Comment'
UNION SELECT 'Unknown', 'No Comment', false
