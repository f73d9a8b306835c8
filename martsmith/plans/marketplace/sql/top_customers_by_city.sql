-- uses: customer_values, dim_customer_load
SELECT state, city,
       row_number() OVER (PARTITION BY state, city ORDER BY lifetime_value DESC, customer_unique_id)::INT AS rank_no,
       customer_unique_id, lifetime_value
FROM customer_values JOIN dim_customer_load USING (customer_unique_id) QUALIFY rank_no <= 10
