-- Each qualified lead with its closed row, if it has one.
SELECT q.mql_id, q.first_contact_date, q.landing_page_id, q.origin, q.received_at,
       c.* EXCLUDE (mql_id, lead_stage, first_contact_date, landing_page_id, origin, received_at),
       CASE WHEN regexp_full_match(c.won_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{8} \d\d:\d\d:\d\d')
            THEN try_strptime(c.won_date, ['%Y-%m-%d %H:%M:%S', '%Y%m%d %H:%M:%S', '%Y-%m-%d']) END AS won,
       [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(t AS DOUBLE))
             THEN try_cast(t AS DOUBLE) END
        FOR t IN [c.declared_product_catalog_size, c.declared_monthly_revenue]] AS declared
FROM (SELECT DISTINCT * FROM mkt_leads WHERE lead_stage = 'qualified') q
LEFT JOIN (SELECT DISTINCT * FROM mkt_leads WHERE lead_stage = 'closed') c ON c.mql_id = q.mql_id
