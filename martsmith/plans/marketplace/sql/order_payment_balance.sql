-- uses: sold_items, order_payments
SELECT order_id, coalesce(items, 0) AS item_count, coalesce(billed, 0)::DECIMAL(18, 2) AS billed_amount,
       coalesce(payments, 0) AS payment_count, coalesce(paid, 0)::DECIMAL(18, 2) AS paid_amount,
       (paid_amount - billed_amount)::DECIMAL(18, 2) AS balance
FROM (SELECT order_id, count(*) AS items, sum(price + freight_value) AS billed FROM sold_items GROUP BY ALL)
FULL JOIN (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
USING (order_id)
