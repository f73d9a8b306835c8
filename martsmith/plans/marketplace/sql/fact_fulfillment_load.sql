-- uses: customer_orders, zip_places
SELECT order_id, customer_unique_id, coalesce(zip, 0) AS destination_zip, order_status,
       strftime(purchased, '%Y%m%d')::INT AS purchase_date_key,
       coalesce(strftime(approved, '%Y%m%d')::INT, -1) AS approved_date_key,
       coalesce(strftime(handed_over, '%Y%m%d')::INT, -1) AS delivered_carrier_date_key,
       coalesce(strftime(delivered, '%Y%m%d')::INT, -1) AS delivered_customer_date_key,
       coalesce(strftime(estimated, '%Y%m%d')::INT, -1) AS estimated_delivery_date_key,
       (handed_over::DATE - approved::DATE)::INT AS days_to_carrier,
       days_to_customer::INT AS days_to_customer, days_late::INT AS days_late,
       order_status = 'delivered' AS is_delivered,
       coalesce(order_status = 'delivered' AND days_late <= 0, false) AS is_on_time
FROM customer_orders LEFT JOIN zip_places ON zip = customer_zip_code_prefix
WHERE purchased > '1900-01-01' AND order_status NOT IN ('canceled', 'created')
