-- uses: order_states
WITH runs (run_no, start, cutoff) AS (
    VALUES (1, DATE '-infinity', DATE '2018-01-01'), (2, DATE '2018-01-01', DATE '2018-07-01'),
           (3, DATE '2018-07-01', DATE 'infinity')
), known_zips AS (
    SELECT zip, min(since) AS since FROM (
        SELECT customer_zip_code_prefix, customer_city, customer_state, received_at FROM mkt_customers
        UNION SELECT seller_zip_code_prefix, seller_city, seller_state, TIMESTAMP '-infinity' FROM mkt_sellers
    ) given (zip, city, state, since) WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY zip
), taken AS (
    SELECT o.*, customer_unique_id, coalesce(zip, 0) AS destination_zip,
           (c.customer_id IS NOT NULL AND purchased > '1900-01-01' AND order_status NOT IN ('canceled', 'created')) IS TRUE
               AS belongs
    FROM (
        SELECT * FROM runs JOIN order_states ON received_at >= start AND received_at < cutoff
        QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY received_at DESC) = 1
    ) o
    LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id AND c.received_at < cutoff
    LEFT JOIN known_zips ON zip = customer_zip_code_prefix AND since < cutoff
)
SELECT order_id, customer_unique_id, destination_zip, order_status,
       strftime(purchased, '%Y%m%d')::INT AS purchase_date_key,
       coalesce(strftime(approved, '%Y%m%d')::INT, -1) AS approved_date_key,
       coalesce(strftime(handed_over, '%Y%m%d')::INT, -1) AS delivered_carrier_date_key,
       coalesce(strftime(delivered, '%Y%m%d')::INT, -1) AS delivered_customer_date_key,
       coalesce(strftime(estimated, '%Y%m%d')::INT, -1) AS estimated_delivery_date_key,
       (handed_over::DATE - approved::DATE)::INT AS days_to_carrier,
       (delivered::DATE - purchased::DATE)::INT AS days_to_customer, (delivered::DATE - estimated::DATE)::INT AS days_late,
       order_status = 'delivered' AS is_delivered, coalesce(is_delivered AND days_late <= 0, false) AS is_on_time,
       max(if(belongs AND NOT was_stored, run_no, NULL)) OVER (PARTITION BY order_id) AS inserted_run_no,
       run_no AS written_run_no
FROM (SELECT *, lag(belongs, 1, false) OVER (PARTITION BY order_id ORDER BY run_no) AS was_stored FROM taken)
QUALIFY belongs AND run_no = max(run_no) OVER (PARTITION BY order_id)
