SELECT customer_unique_id, row_number() OVER (ORDER BY load_no, customer_unique_id) AS customer_key, load_no
FROM (
    SELECT customer_unique_id,
           min(CASE WHEN received_at < '2018-01-01' THEN 1 WHEN received_at < '2018-07-01' THEN 2 ELSE 3 END) AS load_no
    FROM mkt_customers GROUP BY ALL
)
