-- The exact counts that the monthly estimates approximate.
-- uses: sold_items
SELECT period, count(*) AS items_sold, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers
FROM (SELECT *, unnest([strftime(purchased, '%Y-%m'), 'all']) AS period FROM sold_items)
WHERE year(purchased) BETWEEN 2016 AND 2020 GROUP BY ALL
