-- uses: roster_students
SELECT seq AS line_no, record_id AS student_id, coalesce(student_name, '') AS student_name,
       if(record_id IS NULL, 'missing_id', 'repeated_id') AS reason
FROM graded_requests ANTI JOIN roster_students USING (seq) WHERE entity = 'student' AND op = 'insert'
