-- uses: contacted_leads, sold_items
SELECT origin, count(DISTINCT seller_id) AS sellers_acquired, sum(price)::DECIMAL(18, 2) AS total_revenue_generated
FROM contacted_leads JOIN sold_items USING (seller_id) WHERE is_closed GROUP BY ALL
