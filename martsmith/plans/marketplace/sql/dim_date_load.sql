-- uses: last_orders
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, dayofweek(day)::INT AS day_of_week,
       dayofmonth(day)::INT AS day_of_month, month(day)::INT AS month, monthname(day) AS month_name,
       quarter(day)::INT AS quarter, year(day)::INT AS year, dayofweek(day) IN (0, 6) AS is_weekend,
       (SELECT count(*) FROM last_orders WHERE purchased::DATE = day::DATE) AS order_count
FROM generate_series(DATE '2016-01-01', DATE '2020-12-31', INTERVAL 1 DAY) days (day)
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, 'Unknown', NULL, NULL, NULL, count(*)
FROM last_orders WHERE purchased IS NULL OR year(purchased) NOT BETWEEN 2016 AND 2020
