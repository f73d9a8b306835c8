-- Without the surrogate key, whose values are free.
-- uses: qualified_leads
SELECT mql_id, landing_page_id, origin, business_segment, lead_type, lead_behaviour_profile,
       coalesce(regexp_full_match(has_company, ' *[+-]?\d*[1-9]\d* *'), false) AS has_company,
       coalesce(regexp_full_match(has_gtin, ' *[+-]?\d*[1-9]\d* *'), false) AS has_gtin,
       average_stock, business_type,
       CASE WHEN declared[1] IS NULL THEN 'Unknown' WHEN declared[1] < 50 THEN '< 50'
            WHEN declared[1] <= 500 THEN '50 - 500' ELSE '> 500' END AS catalog_size_band,
       CASE WHEN declared[2] IS NULL THEN 'Unknown' WHEN declared[2] < 10000 THEN '< $10k'
            WHEN declared[2] <= 50000 THEN '$10k - $50k' ELSE '> $50k' END AS revenue_band
FROM qualified_leads
