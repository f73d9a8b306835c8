-- Every order row with its five time texts read, null where unreadable.
SELECT order_id, customer_id, order_status, received_at,
       times[1] AS purchased, times[2] AS approved, times[3] AS handed_over,
       times[4] AS delivered, times[5] AS estimated
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{8} \d\d:\d\d:\d\d')
             THEN try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y%m%d %H:%M:%S', '%Y-%m-%d']) END
        FOR t IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                  order_delivered_customer_date, order_estimated_delivery_date]
    ] AS times
    FROM mkt_orders
)
