WITH closed AS (SELECT * FROM mkt_leads WHERE lead_stage = 'closed'),
uses (table_name, column_name, value, known) AS (
    SELECT 'mkt_order_items', 'order_id', order_id, order_id IN (SELECT order_id FROM mkt_orders) FROM mkt_order_items
    UNION ALL SELECT 'mkt_payments', 'order_id', order_id, order_id IN (SELECT order_id FROM mkt_orders) FROM mkt_payments
    UNION ALL SELECT 'mkt_reviews', 'order_id', order_id, order_id IN (SELECT order_id FROM mkt_orders) FROM mkt_reviews
    UNION ALL SELECT 'mkt_order_items', 'product_id', product_id, product_id IN (SELECT product_id FROM mkt_products)
    FROM mkt_order_items
    UNION ALL SELECT 'mkt_order_items', 'seller_id', seller_id, seller_id IN (SELECT seller_id FROM mkt_sellers)
    FROM mkt_order_items
    UNION ALL SELECT 'mkt_leads', 'seller_id', seller_id, seller_id IN (SELECT seller_id FROM mkt_sellers) FROM closed
    UNION ALL SELECT 'mkt_orders', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM mkt_customers)
    FROM mkt_orders
    UNION ALL SELECT 'mkt_leads', 'mql_id', mql_id, mql_id IN (SELECT mql_id FROM mkt_leads WHERE lead_stage = 'qualified')
    FROM closed
)
SELECT table_name, column_name, count(uses.table_name) AS rows_checked, rows_checked - count(value) AS null_rows,
       count(value) FILTER (NOT known) AS orphan_rows, count(DISTINCT value) FILTER (NOT known) AS orphan_keys
FROM (VALUES ('mkt_order_items', 'order_id'), ('mkt_payments', 'order_id'), ('mkt_reviews', 'order_id'),
             ('mkt_order_items', 'product_id'), ('mkt_order_items', 'seller_id'), ('mkt_leads', 'seller_id'),
             ('mkt_orders', 'customer_id'), ('mkt_leads', 'mql_id')) checked (table_name, column_name)
LEFT JOIN uses USING (table_name, column_name) GROUP BY 1, 2
