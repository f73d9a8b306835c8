-- uses: contacted_leads
SELECT business_segment, count(*) AS closed_leads,
       round(10 * sum(days_to_close) / count(days_to_close)) / 10 AS avg_days_to_close,
       (round(sum(100 * declared[2]) / count(declared[2]))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_declared_monthly_revenue
FROM contacted_leads WHERE is_closed AND business_segment IS NOT NULL GROUP BY ALL
