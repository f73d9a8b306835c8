-- uses: customer_values
SELECT CASE WHEN order_count > 5 THEN 'Loyal (6+)' WHEN order_count > 1 THEN 'Repeat (2-5)' ELSE 'One-time' END
           AS order_count_bucket,
       count(*) AS customer_count, sum(lifetime_value)::DECIMAL(18, 2) AS total_revenue_in_bucket
FROM customer_values GROUP BY ALL
