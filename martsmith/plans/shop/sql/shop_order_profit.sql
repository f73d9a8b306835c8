-- uses: shop_fact_sales
SELECT order_id, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS order_date,
       sum(sales_amount_base)::DECIMAL(18, 2) AS total_sales_base,
       sum(cost_amount_base)::DECIMAL(18, 2) AS total_cost_base,
       sum(net_profit_base)::DECIMAL(18, 2) AS total_net_profit_base,
       sum(allocated_tax_amount_local)::DECIMAL(18, 2) AS total_tax_local
FROM shop_fact_sales WHERE order_status != 'cancelled' AND date_key // 10000 BETWEEN 2024 AND 2030 GROUP BY ALL
