-- uses: registry_change_outcomes
WITH applied AS (
    SELECT DISTINCT * REPLACE (
               if(op = 'insert', true, is_active) AS is_active,
               if(op = 'insert' AND NOT list_contains(set_fields, 'status'), 'enrolled', status) AS status),
           list_filter(CASE entity WHEN 'student' THEN ['student_name', 'email', 'is_active']
                                   WHEN 'course' THEN ['title', 'description', 'instructor']
                                   ELSE ['student_id', 'course_id', 'status'] END,
                       lambda name: op = 'insert' OR list_contains(set_fields, name) AND NOT suffix(name, '_id')) AS writes
    FROM school_changes WHERE seq IN (SELECT seq FROM registry_change_outcomes WHERE outcome = 'applied')
)
SELECT entity, record_id,
       last(student_name ORDER BY seq) FILTER ('student_name' IN writes) AS student_name,
       last(email ORDER BY seq) FILTER ('email' IN writes) AS email,
       last(is_active ORDER BY seq) FILTER ('is_active' IN writes) AS is_active,
       last(title ORDER BY seq) FILTER ('title' IN writes) AS title,
       last(description ORDER BY seq) FILTER ('description' IN writes) AS description,
       last(instructor ORDER BY seq) FILTER ('instructor' IN writes) AS instructor,
       last(student_id ORDER BY seq) FILTER ('student_id' IN writes) AS student_id,
       last(course_id ORDER BY seq) FILTER ('course_id' IN writes) AS course_id,
       last(status ORDER BY seq) FILTER ('status' IN writes) AS status,
       max(seq) AS last_seq
FROM applied GROUP BY entity, record_id HAVING last(op ORDER BY seq) != 'delete'
