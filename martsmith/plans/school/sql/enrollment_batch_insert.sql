WITH inserts AS (SELECT DISTINCT * FROM school_changes WHERE op = 'insert')
SELECT seq, student_id, course_id, outcome,
       CASE WHEN outcome = 'inserted' THEN if(list_contains(set_fields, 'status'), status, 'enrolled') END AS status
FROM (
    SELECT *, CASE WHEN student_id IS NULL OR course_id IS NULL THEN 'missing_field'
                   WHEN NOT EXISTS (FROM inserts WHERE entity = 'student' AND record_id = e.student_id) THEN 'unknown_student'
                   WHEN NOT EXISTS (FROM inserts WHERE entity = 'course' AND record_id = e.course_id) THEN 'unknown_course'
                   ELSE 'inserted' END AS outcome
    FROM inserts e WHERE entity = 'enrollment'
)
