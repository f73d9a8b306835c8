-- uses: contacted_leads
SELECT mql_id, strftime(first_contact_date, '%Y%m%d')::INT AS first_contact_date_key,
       coalesce(strftime(won, '%Y%m%d')::INT, -1) AS won_date_key, coalesce(s.seller_id, 'UNKNOWN') AS seller_id,
       is_closed, days_to_close,
       declared[1] AS declared_product_catalog_size, declared[2] AS declared_monthly_revenue
FROM contacted_leads l LEFT JOIN mkt_sellers s ON s.seller_id = l.seller_id
