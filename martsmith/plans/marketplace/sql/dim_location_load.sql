-- Without the surrogate key, whose values are free.
SELECT *, row_number() OVER (PARTITION BY zip_code_prefix ORDER BY city, state) = 1 AS represents_zip
FROM (
    SELECT zip AS zip_code_prefix,
           CASE lower(name) WHEN 'sao paulo' THEN 'São Paulo' WHEN 'sao' THEN 'São' ELSE name END AS city, state
    FROM (
        SELECT zip, regexp_replace(city, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS name, state
        FROM (SELECT customer_zip_code_prefix, customer_city, customer_state FROM mkt_customers
              UNION SELECT seller_zip_code_prefix, seller_city, seller_state FROM mkt_sellers) given (zip, city, state)
        WHERE zip IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    )
    UNION SELECT 0, 'Unknown', 'Unknown'
)
