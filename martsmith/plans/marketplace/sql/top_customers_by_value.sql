-- uses: customer_values
SELECT * FROM customer_values ORDER BY lifetime_value DESC, customer_unique_id LIMIT 10
