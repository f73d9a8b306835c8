-- uses: roster_students
SELECT count(*) AS student_count, coalesce(avg(average), 0) AS class_average,
       first(student_id ORDER BY compared DESC, seq) AS top_student_id,
       first(average ORDER BY compared DESC, seq) AS top_average,
       first(student_id ORDER BY compared, seq) AS lowest_student_id,
       first(average ORDER BY compared, seq) AS lowest_average,
       count(*) FILTER (letter = 'A') AS count_a, count(*) FILTER (letter = 'B') AS count_b,
       count(*) FILTER (letter = 'C') AS count_c, count(*) FILTER (letter = 'D') AS count_d,
       count(*) FILTER (letter = 'F') AS count_f
FROM roster_students
