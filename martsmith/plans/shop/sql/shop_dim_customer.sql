-- Without the surrogate key, whose values are free.
SELECT u.row_id AS user_id, u.full_name, u.email, u.phone, u.address, c.currency_code AS preferred_currency_code,
       TIMESTAMP '2026-01-01' AS effective_start_date, NULL::TIMESTAMP AS effective_end_date, true AS is_current
FROM shop_records u
LEFT JOIN shop_records c ON c.source_table = 'currencies' AND c.row_id = u.preferred_currency_id
WHERE u.source_table = 'users'
