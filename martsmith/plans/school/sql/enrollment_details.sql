-- uses: registry_apply_changes
SELECT e.record_id AS enrollment_id, e.status, e.student_id, s.record_id IS NOT NULL AS student_found, s.student_name,
       s.email, s.is_active, e.course_id, c.record_id IS NOT NULL AS course_found, c.title, c.instructor
FROM registry_apply_changes e
LEFT JOIN registry_apply_changes s ON s.entity = 'student' AND s.record_id = e.student_id
LEFT JOIN registry_apply_changes c ON c.entity = 'course' AND c.record_id = e.course_id
WHERE e.entity = 'enrollment'
