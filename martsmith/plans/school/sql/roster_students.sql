-- uses: graded_requests
SELECT seq, record_id AS student_id, student_name AS given_name, coalesce(student_name, '') AS name, grades AS cells,
       valid, coalesce(list_avg(valid), 0) AS average, round(average, 9) AS compared,
       CASE WHEN compared >= 90 THEN 'A' WHEN compared >= 80 THEN 'B' WHEN compared >= 70 THEN 'C'
            WHEN compared >= 60 THEN 'D' ELSE 'F' END AS letter
FROM graded_requests WHERE entity = 'student' AND op = 'insert' AND record_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY record_id)
