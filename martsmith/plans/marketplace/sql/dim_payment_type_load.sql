-- Without the surrogate key, whose values are free.
SELECT payment_type AS payment_type_code,
       coalesce(array_to_string([upper(piece[1]) || lower(piece[2:])
           FOR piece IN regexp_extract_all(replace(payment_type, '_', ' '), '\pL+|\PL+')], ''), '') AS payment_type_desc
FROM (SELECT payment_type FROM mkt_payments WHERE payment_type IS NOT NULL UNION SELECT 'UNKNOWN')
