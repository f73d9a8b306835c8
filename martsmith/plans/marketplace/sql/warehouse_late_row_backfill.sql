-- uses: visible_facts, fact_names
WITH marks AS (
    SELECT table_name, cutoff, greatest(TIMESTAMP '1900-01-01', max(max(source_time)) OVER (
        PARTITION BY table_name ORDER BY cutoff ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS start
    FROM visible_facts GROUP BY table_name, cutoff
), fates AS (
    SELECT table_name, coalesce(bool_or(source_time > start), false) AS is_stored,
           max(source_time) FILTER (cutoff = 'infinity' AND source_time > '1900-01-01') AS final_time
    FROM visible_facts JOIN marks USING (table_name, cutoff) GROUP BY table_name, fact_key
)
SELECT table_name, count(*) FILTER (is_stored) AS rows_before, count(final_time) FILTER (NOT is_stored) AS rows_recovered,
       rows_before + rows_recovered AS row_count, min(final_time) FILTER (NOT is_stored) AS oldest_recovered,
       count(*) FILTER (is_stored AND final_time IS NULL) AS surplus_rows
FROM fact_names LEFT JOIN fates USING (table_name) GROUP BY table_name
