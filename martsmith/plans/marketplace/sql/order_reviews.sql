-- uses: scored_reviews, customer_orders
SELECT r.*, o.customer_unique_id
FROM scored_reviews r JOIN customer_orders o USING (order_id) WHERE r.created > '1900-01-01'
