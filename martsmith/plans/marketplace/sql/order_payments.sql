-- uses: customer_orders
SELECT p.order_id, p.payment_sequential, o.customer_unique_id,
       coalesce(p.payment_type, 'UNKNOWN') AS payment_type_code,
       CASE p.payment_installments WHEN 0 THEN 1 ELSE p.payment_installments END AS payment_installments,
       p.payment_value::VARCHAR::DECIMAL(18, 2) AS payment_value, o.purchased
FROM (SELECT DISTINCT * FROM mkt_payments WHERE payment_installments IS NOT NULL AND isfinite(payment_value)) p
JOIN customer_orders o USING (order_id)
WHERE o.purchased > '1900-01-01'
