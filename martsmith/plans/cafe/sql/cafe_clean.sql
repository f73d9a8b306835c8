-- uses: typed_transactions
WITH repaired AS (
    SELECT *,
           coalesce(item, CASE price WHEN 1 THEN 'Cookie' WHEN 1.5 THEN 'Tea' WHEN 2 THEN 'Coffee' WHEN 5 THEN 'Salad' END)
               AS known_item,
           coalesce(price, CASE known_item WHEN 'Cookie' THEN 1 WHEN 'Tea' THEN 1.5 WHEN 'Coffee' THEN 2
                                           WHEN 'Cake' THEN 3 WHEN 'Juice' THEN 3 WHEN 'Sandwich' THEN 4
                                           WHEN 'Smoothie' THEN 4 WHEN 'Salad' THEN 5 END) AS listed_price,
           coalesce(total, quantity * listed_price) AS known_total,
           coalesce(quantity, known_total / nullif(listed_price, 0)) AS known_quantity,
           coalesce(listed_price, known_total / nullif(known_quantity, 0)) AS known_price
    FROM typed_transactions
)
SELECT transaction_id, known_item AS item, trunc(known_quantity)::BIGINT AS quantity, known_price AS price_per_unit,
       known_total AS total_spent, coalesce(payment_method, 'Unknown') AS payment_method,
       coalesce(sale_location, 'Unknown') AS sale_location, day AS transaction_date,
       CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) <= 5 THEN 'Spring'
            WHEN month(day) <= 8 THEN 'Summer' ELSE 'Fall' END AS season
FROM repaired WHERE COLUMNS('^(known_.*|day)$') IS NOT NULL
