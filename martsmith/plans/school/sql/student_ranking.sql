-- uses: roster_students
SELECT student_id, row_number() OVER (ORDER BY compared DESC, seq) AS rank_no, name AS student_name, average,
       printf('%.1f', round_even(round(10 * average, 9), 0) / 10) AS average_text, letter
FROM roster_students
