-- Quotients are taken in integer tenths of a cent, which the cast then rounds exactly.
WITH lines AS (
    SELECT i.row_id AS order_item_id, i.order_id, o.status AS order_status,
           coalesce(strftime(o.order_date, '%Y%m%d')::INT, -1) AS date_key,
           coalesce(u.row_id, -1) AS user_id, coalesce(b.row_id, -1) AS branch_id, coalesce(c.row_id, -1) AS currency_id,
           coalesce(p.row_id, -1) AS product_id, coalesce(m.row_id, -1) AS method_id, i.quantity,
           i.quantity * (100 * i.unit_sale_price)::HUGEINT AS sales,
           i.quantity * (100 * i.unit_purchase_price)::HUGEINT AS cost,
           (100 * o.tax_amount)::HUGEINT AS tax, (100 * o.subtotal)::HUGEINT AS subtotal,
           nullif((10000 * c.exchange_rate_to_base)::HUGEINT, 0) AS rate
    FROM shop_records i
    JOIN shop_records o ON o.source_table = 'orders' AND o.row_id = i.order_id
    LEFT JOIN shop_records u ON u.source_table = 'users' AND u.row_id = o.user_id
    LEFT JOIN shop_records b ON b.source_table = 'branches' AND b.row_id = o.branch_id
    LEFT JOIN shop_records c ON c.source_table = 'currencies' AND c.row_id = o.currency_id
    LEFT JOIN shop_records p ON p.source_table = 'products' AND p.row_id = i.product_id
    LEFT JOIN (SELECT order_id, first(method_id ORDER BY row_id) AS method_id
               FROM shop_records WHERE source_table = 'payments' GROUP BY ALL) paid ON paid.order_id = i.order_id
    LEFT JOIN shop_records m ON m.source_table = 'payment_methods' AND m.row_id = paid.method_id
    WHERE i.source_table = 'order_items'
)
SELECT * EXCLUDE (sales, cost, tax, subtotal, rate),
       (sales::BIGINT * 0.01)::DECIMAL(18, 2) AS sales_amount_local,
       (cost::BIGINT * 0.01)::DECIMAL(18, 2) AS cost_amount_local,
       ((sales - cost)::BIGINT * 0.01)::DECIMAL(18, 2) AS net_profit_local,
       (if(subtotal > 0, 10 * sales * tax // subtotal, 0)::BIGINT * 0.001)::DECIMAL(18, 2) AS allocated_tax_amount_local,
       ((100000 * sales // rate)::BIGINT * 0.001)::DECIMAL(18, 2) AS sales_amount_base,
       ((100000 * cost // rate)::BIGINT * 0.001)::DECIMAL(18, 2) AS cost_amount_base,
       ((100000 * (sales - cost) // rate)::BIGINT * 0.001)::DECIMAL(18, 2) AS net_profit_base
FROM lines
