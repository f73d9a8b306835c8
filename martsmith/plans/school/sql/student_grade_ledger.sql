-- uses: roster_students
WITH cells AS (
    SELECT r.seq, generate_subscripts(r.grades, 1)::INT AS cell_no, r.record_id AS student_id,
           unnest(r.grades) AS grade_text, s.seq AS line_no
    FROM graded_requests r LEFT JOIN roster_students s ON s.student_id = r.record_id AND s.seq <= r.seq
    WHERE entity = 'student' AND (op = 'add_grades' OR r.seq = s.seq)
), decided AS (
    SELECT * EXCLUDE (line_no),
           CASE WHEN line_no IS NULL THEN 'unknown_student'
                WHEN regexp_full_match(grade_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND try_cast(grade_text AS DOUBLE) BETWEEN 0 AND 100 THEN 'appended'
                ELSE 'invalid_grade' END AS outcome
    FROM cells
)
SELECT *, if(outcome = 'appended', try_cast(grade_text AS DOUBLE), NULL) AS grade,
       if(outcome = 'appended', row_number() OVER (PARTITION BY student_id, outcome ORDER BY seq, cell_no), NULL) AS grade_no
FROM decided
