-- What reading each student's JSON must give back.
-- uses: roster_students
SELECT student_id, given_name AS student_name, cells AS grades FROM roster_students
