-- uses: warehouse_audit_keys, warehouse_audit_references, warehouse_audit_rules
SELECT table_name, max(rows_checked) AS row_count, count(*) AS checks_run,
       count(*) FILTER (found > 0) AS checks_failed, sum(found)::BIGINT AS violations, sum(found) = 0 AS passed
FROM (FROM warehouse_audit_keys UNION ALL FROM warehouse_audit_references UNION ALL FROM warehouse_audit_rules)
     checks (table_name, check_name, rows_checked, found)
GROUP BY table_name
