-- uses: shop_fact_sales, shop_full_refresh
WITH flagged AS (
    SELECT sales_amount_base, [date_key // 10000 NOT BETWEEN 2024 AND 2030, user_id = -1, product_id = -1,
                               branch_id = -1, currency_id = -1, false] AS single,
           single || [list_bool_or(single)] AS broken
    FROM shop_fact_sales
), checks AS (
    SELECT unnest(['date_key', 'customer_key', 'product_key', 'branch_key', 'currency_key', 'payment_method_key', 'any'])
               AS column_name, unnest(range(1, 8)) AS place
)
SELECT 'fact_sales' AS table_name, column_name, 'reference' AS rule_name, count(broken) AS rows_checked,
       count(*) FILTER (broken[place]) AS violations,
       coalesce(sum(sales_amount_base) FILTER (broken[place]), 0)::DECIMAL(18, 2) AS affected_sales_base
FROM checks LEFT JOIN flagged ON true GROUP BY column_name
UNION ALL
SELECT table_name, unnest(['date_key', 'product_key']), 'reference', row_count, 0, NULL
FROM shop_full_refresh WHERE table_name = 'fact_inventory_snapshot'
UNION ALL
SELECT table_name, table_name[5:] || '_key', 'unique', row_count, 0, NULL FROM shop_full_refresh WHERE table_name LIKE 'dim%'
