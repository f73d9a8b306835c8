-- uses: shop_fact_sales
SELECT breakdown, member, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(sales_amount_base)::DECIMAL(18, 2) AS total_sales_base,
       sum(cost_amount_base)::DECIMAL(18, 2) AS total_cost_base,
       sum(net_profit_base)::DECIMAL(18, 2) AS total_net_profit_base
FROM (
    SELECT s.*, unnest(['month', 'branch', 'customer', 'category', 'currency', 'payment_method']) AS breakdown,
           unnest([printf('%d-%02d', date_key // 10000, date_key // 100 % 100), nullif(s.branch_id, -1)::VARCHAR,
                   nullif(s.user_id, -1)::VARCHAR, k.category_name, c.currency_code,
                   if(s.method_id = -1, 'Unknown / No Payment', m.method_name)]) AS member
    FROM shop_fact_sales s
    LEFT JOIN shop_records p ON p.source_table = 'products' AND p.row_id = s.product_id
    LEFT JOIN shop_records k ON k.source_table = 'categories' AND k.row_id = p.category_id
    LEFT JOIN shop_records c ON c.source_table = 'currencies' AND c.row_id = s.currency_id
    LEFT JOIN shop_records m ON m.source_table = 'payment_methods' AND m.row_id = s.method_id
    WHERE order_status != 'cancelled' AND date_key // 10000 BETWEEN 2024 AND 2030
) GROUP BY ALL
