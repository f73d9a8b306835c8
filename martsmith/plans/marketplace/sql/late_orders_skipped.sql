-- uses: order_states
WITH days AS (
    SELECT received_date, greatest(TIMESTAMP '1900-01-01',
        (SELECT max(purchased) FROM order_states WHERE received_at < received_date)) AS watermark
    FROM (SELECT DISTINCT received_at::DATE AS received_date FROM order_states)
)
SELECT order_id, purchased AS purchase_time, received_date, watermark,
       (watermark::DATE - purchased::DATE)::INT AS days_behind
FROM (SELECT * FROM order_states QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1)
JOIN days ON received_date = received_at::DATE
WHERE purchased <= watermark
