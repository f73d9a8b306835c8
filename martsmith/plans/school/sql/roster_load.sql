-- uses: roster_students
SELECT student_id, name AS student_name, valid AS grades, average, letter FROM roster_students
