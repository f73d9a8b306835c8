-- uses: roster_students
SELECT student_id, name AS student_name, (max(len(valid)) OVER ())::INT AS grade_columns,
       list_resize(valid, grade_columns) AS grade_cells
FROM roster_students
