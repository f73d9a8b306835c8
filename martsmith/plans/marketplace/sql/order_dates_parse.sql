-- uses: last_orders
SELECT order_id, purchased AS purchase_time, coalesce(strftime(purchased, '%Y%m%d')::INT, -1) AS purchase_date_key,
       strftime(purchased, '%d/%m/%Y') AS purchase_day_text, date_trunc('month', purchased)::DATE AS purchase_month,
       (estimated::DATE - purchased::DATE)::INT AS promised_days
FROM last_orders
