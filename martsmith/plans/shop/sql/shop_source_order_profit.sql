SELECT o.row_id AS order_id, o.order_date, sum(i.quantity * i.unit_sale_price)::DECIMAL(18, 2) AS total_sales,
       sum(i.quantity * i.unit_purchase_price)::DECIMAL(18, 2) AS total_cost,
       sum(i.quantity * (i.unit_sale_price - i.unit_purchase_price))::DECIMAL(18, 2) AS net_profit
FROM shop_records o JOIN shop_records i ON i.source_table = 'order_items' AND i.order_id = o.row_id
WHERE o.source_table = 'orders' AND o.status != 'cancelled' GROUP BY ALL
