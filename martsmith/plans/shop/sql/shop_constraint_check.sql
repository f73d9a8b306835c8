WITH cells AS (
    UNPIVOT (SELECT source_table, COLUMNS(* EXCLUDE (source_table))::VARCHAR FROM shop_records)
    ON COLUMNS(* EXCLUDE (source_table)) INTO NAME column_name VALUE value
),
sizes AS (SELECT source_table, count(*) AS size FROM shop_records GROUP BY ALL),
links (source_table, column_name, target) AS (VALUES
    ('categories', 'parent_category_id', 'categories'), ('users', 'preferred_currency_id', 'currencies'),
    ('products', 'brand_id', 'brands'), ('products', 'category_id', 'categories'),
    ('orders', 'user_id', 'users'), ('orders', 'branch_id', 'branches'), ('orders', 'currency_id', 'currencies'),
    ('payments', 'order_id', 'orders'), ('payments', 'method_id', 'payment_methods'),
    ('order_items', 'order_id', 'orders'), ('order_items', 'product_id', 'products')
),
required (source_table, column_name) AS (
    SELECT 'users', unnest(['full_name', 'email'])
    UNION ALL SELECT 'products', unnest(['brand_id', 'category_id', 'stock_quantity', 'min_stock_level'])
    UNION ALL SELECT 'orders', unnest(['user_id', 'branch_id', 'currency_id', 'order_date', 'status'])
    UNION ALL SELECT 'order_items', 'product_id'
)
SELECT source_table, column_name, 'reference' AS rule_name, coalesce(size, 0) AS rows_checked,
       (SELECT count(*) FROM cells c
        WHERE c.source_table = l.source_table AND c.column_name = l.column_name
          AND NOT EXISTS (FROM shop_records t WHERE t.source_table = l.target AND t.row_id::VARCHAR = c.value)) AS violations
FROM links l LEFT JOIN sizes USING (source_table)
UNION ALL
SELECT source_table, column_name, 'required', coalesce(size, 0), coalesce(size, 0) - count(value)
FROM required LEFT JOIN sizes USING (source_table) LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name, size
UNION ALL
SELECT 'users', 'email', 'unique', coalesce(sum(holders), 0)::BIGINT, count(email) FILTER (holders > 1)
FROM (SELECT email, count(*) AS holders FROM shop_records WHERE source_table = 'users' GROUP BY ALL)
