-- uses: order_states
SELECT order_id, order_status,
       coalesce(strftime(purchased, '%Y%m%d')::INT, -1) AS purchase_date_key,
       coalesce(strftime(approved, '%Y%m%d')::INT, -1) AS approved_date_key,
       coalesce(strftime(handed_over, '%Y%m%d')::INT, -1) AS delivered_carrier_date_key,
       coalesce(strftime(delivered, '%Y%m%d')::INT, -1) AS delivered_customer_date_key,
       coalesce(strftime(estimated, '%Y%m%d')::INT, -1) AS estimated_delivery_date_key,
       (delivered::DATE - estimated::DATE)::INT AS days_late, order_status = 'delivered' AS is_delivered,
       coalesce(is_delivered AND days_late <= 0, false) AS is_on_time
FROM (
    SELECT order_id, last(order_status ORDER BY received_at) AS order_status,
           arg_max(COLUMNS(['purchased', 'approved', 'handed_over', 'delivered', 'estimated']), received_at)
    FROM order_states GROUP BY order_id
)
WHERE order_status NOT IN ('canceled', 'created')
