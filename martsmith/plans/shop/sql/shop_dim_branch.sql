-- Without the surrogate key, whose values are free.
SELECT row_id AS branch_id, branch_name, city, location_details, manager_name,
       TIMESTAMP '2026-01-01' AS effective_start_date, NULL::TIMESTAMP AS effective_end_date, true AS is_current
FROM shop_records WHERE source_table = 'branches'
