-- uses: roster_students
SELECT s.student_id, s.valid || coalesce(added, []) AS grades, coalesce(len(added), 0) AS added_count,
       coalesce(reported - len(added), 0)::BIGINT AS rejected_count,
       coalesce(list_avg(s.valid || coalesce(added, [])), 0) AS average
FROM roster_students s LEFT JOIN (
    SELECT s.student_id, flatten(list(r.valid ORDER BY r.seq)) AS added, sum(len(r.grades)) AS reported
    FROM graded_requests r JOIN roster_students s ON s.student_id = r.record_id AND r.seq > s.seq
    WHERE entity = 'student' AND op = 'add_grades' GROUP BY ALL
) USING (student_id)
