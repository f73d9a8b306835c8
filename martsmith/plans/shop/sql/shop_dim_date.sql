SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, dayname(day) AS day_name,
       monthname(day) AS month_name, quarter(day)::INT AS quarter, year(day)::INT AS year,
       isodow(day) IN (5, 6) AS is_weekend, strftime(day, '%m-%d') IN ('02-22', '09-23') AS is_holiday,
       (SELECT count(*) FROM shop_records WHERE source_table = 'orders' AND order_date::DATE = day::DATE) AS order_count
FROM generate_series(DATE '2024-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days (day)
