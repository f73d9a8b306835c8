-- uses: daily_revenue_totals
SELECT full_date, daily_revenue, avg(daily_revenue) OVER (ORDER BY full_date ROWS 6 PRECEDING) AS moving_avg_7d
FROM daily_revenue_totals
