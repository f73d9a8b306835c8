-- uses: customer_orders
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, s.seller_zip_code_prefix,
       i.price::VARCHAR::DECIMAL(18, 2) AS price, i.freight_value::VARCHAR::DECIMAL(18, 2) AS freight_value,
       o.customer_id, o.customer_unique_id, o.customer_zip_code_prefix, o.purchased
FROM (SELECT DISTINCT * FROM mkt_order_items WHERE isfinite(price) AND isfinite(freight_value)) i
JOIN mkt_sellers s USING (seller_id)
JOIN customer_orders o USING (order_id)
WHERE o.purchased > '1900-01-01'
