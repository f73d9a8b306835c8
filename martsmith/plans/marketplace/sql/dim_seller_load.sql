-- Without the surrogate key, whose values are free.
-- uses: zip_places
SELECT s.seller_id, d.business_segment, d.lead_type, d.business_type, coalesce(p.zip, 0) AS zip_code_prefix,
       coalesce(p.city, 'Unknown') AS city, coalesce(p.state, 'Unknown') AS state
FROM mkt_sellers s
LEFT JOIN zip_places p ON p.zip = s.seller_zip_code_prefix
LEFT JOIN (
    SELECT * FROM mkt_leads WHERE lead_stage = 'closed'
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY received_at DESC, mql_id DESC) = 1
) d USING (seller_id)
WHERE s.seller_id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 0, 'Unknown', 'Unknown'
