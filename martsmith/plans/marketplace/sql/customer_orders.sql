-- uses: last_orders
SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix,
       delivered::DATE - estimated::DATE AS days_late, delivered::DATE - purchased::DATE AS days_to_customer
FROM last_orders o JOIN mkt_customers c USING (customer_id)
