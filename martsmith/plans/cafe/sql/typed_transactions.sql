SELECT transaction_id, item, numbers[1] AS quantity, numbers[2] AS price, numbers[3] AS total, payment_method,
       sale_location,
       CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') THEN try_cast(transaction_date AS DATE) END AS day
FROM (
    SELECT *, [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(t AS DOUBLE))
                    THEN try_cast(t AS DOUBLE) END
               FOR t IN [quantity, price_per_unit, total_spent]] AS numbers
    FROM (SELECT nullif(nullif(nullif(COLUMNS(*), ''), 'ERROR'), 'UNKNOWN') FROM cafe_transactions)
)
