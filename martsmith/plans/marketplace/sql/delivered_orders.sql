-- uses: customer_orders
SELECT *, coalesce(days_late <= 0, false)::INT AS on_time
FROM customer_orders WHERE order_status = 'delivered' AND purchased > '1900-01-01'
