-- uses: visible_facts, fact_names
WITH runs (run_no, cutoff) AS (VALUES (1, DATE '2018-01-01'), (2, DATE '2018-07-01'), (3, DATE 'infinity')),
marks AS (
    SELECT run_no, cutoff, table_name, greatest(TIMESTAMP '1900-01-01', (
        SELECT max(source_time) FROM visible_facts v WHERE v.table_name = f.table_name AND v.cutoff <= runs.cutoff
    )) AS watermark
    FROM runs, fact_names f
),
stored AS (
    SELECT table_name, fact_key, min(run_no) AS run_no
    FROM visible_facts JOIN (
        SELECT *, lag(watermark, 1, TIMESTAMP '1900-01-01') OVER (PARTITION BY table_name ORDER BY run_no) AS start
        FROM marks
    ) USING (table_name, cutoff)
    WHERE source_time > start GROUP BY ALL
)
SELECT m.run_no, table_name, count(*) FILTER (s.run_no = m.run_no) AS rows_inserted,
       count(*) FILTER (s.run_no <= m.run_no) AS row_count, watermark
FROM marks m LEFT JOIN stored s USING (table_name) GROUP BY m.run_no, table_name, watermark
