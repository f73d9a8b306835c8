-- uses: contacted_leads
SELECT origin, count(*) AS leads_qualified, count(*) FILTER (is_closed) AS leads_closed,
       round(10000 * leads_closed / leads_qualified) / 100 AS conversion_pct, avg(days_to_close) AS avg_days_to_close
FROM contacted_leads GROUP BY origin
