-- uses: visible_facts, fact_names
WITH first_run AS (
    SELECT table_name, greatest(TIMESTAMP '1900-01-01', max(source_time) FILTER (cutoff = '2018-01-01')) AS reached
    FROM visible_facts GROUP BY ALL
),
stored AS (
    SELECT * FROM visible_facts JOIN first_run USING (table_name)
    WHERE cutoff = '2018-01-01' AND source_time > '1900-01-01' OR cutoff = 'infinity' AND source_time > reached
)
SELECT table_name, count(DISTINCT fact_key) AS row_count, 0::BIGINT AS duplicate_keys,
       coalesce(max(source_time), TIMESTAMP '1900-01-01') AS watermark
FROM fact_names LEFT JOIN stored USING (table_name) GROUP BY ALL
