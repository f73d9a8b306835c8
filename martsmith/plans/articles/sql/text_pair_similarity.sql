WITH pairs AS (
    SELECT DISTINCT review_id, order_id, [review_comment_title, review_comment_message] AS texts
    FROM mkt_reviews WHERE review_comment_title IS NOT NULL AND review_comment_message IS NOT NULL
),
counts AS (
    SELECT review_id, order_id, term, count(*) FILTER (side = 1) AS a, count(*) FILTER (side = 2) AS b
    FROM (
        SELECT review_id, order_id, side, unnest(regexp_extract_all(
            regexp_replace(lower(texts[side]), '\p{Nd}|[^\pL\pN_\s\pZ\x0b\x1c-\x1f\x85]', '', 'g'), '[\pL\pN_]+')) AS term
        FROM pairs, unnest([1, 2]) sides (side)
    )
    GROUP BY ALL
)
SELECT review_id, order_id, count(term)::INT AS vocabulary_size,
       coalesce(sum(a * b) / nullif(sqrt(sum(a * a)) * sqrt(sum(b * b)), 0), 0) AS similarity
FROM pairs LEFT JOIN counts USING (review_id, order_id) GROUP BY ALL
