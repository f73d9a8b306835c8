-- Without the surrogate key, whose values are free.
-- uses: zip_places
SELECT customer_unique_id, coalesce(p.zip, 0) AS zip_code_prefix,
       coalesce(p.city, 'Unknown') AS city, coalesce(p.state, 'Unknown') AS state
FROM (SELECT customer_unique_id, max(customer_zip_code_prefix) AS zip FROM mkt_customers GROUP BY ALL) c
LEFT JOIN zip_places p ON p.zip = c.zip
