-- uses: order_states
SELECT * FROM order_states QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
