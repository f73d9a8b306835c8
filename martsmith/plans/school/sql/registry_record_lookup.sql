-- uses: registry_apply_changes
SELECT entity, record_id, last_seq IS NOT NULL AS found, * EXCLUDE (entity, record_id, last_seq)
FROM (
    SELECT entity, record_id FROM school_changes WHERE entity IN ('student', 'course', 'enrollment')
    UNION SELECT 'student', student_id FROM school_changes WHERE entity = 'enrollment'
    UNION SELECT 'course', course_id FROM school_changes WHERE entity = 'enrollment'
) LEFT JOIN registry_apply_changes USING (entity, record_id)
WHERE record_id IS NOT NULL
