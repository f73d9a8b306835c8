-- uses: order_payments
SELECT * EXCLUDE (purchased), payment_value <= 0 AS is_zero_value FROM order_payments
