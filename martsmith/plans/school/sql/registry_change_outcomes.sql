-- Replays each record's changes one step at a time.
WITH RECURSIVE steps AS (
    SELECT seq, entity, op, record_id, row_number() OVER (PARTITION BY entity, record_id ORDER BY seq) AS step,
           list_filter(CASE entity
               WHEN 'student' THEN [if(student_name IS NULL, 'student_name', NULL), if(email IS NULL, 'email', NULL)]
               WHEN 'course' THEN [if(title IS NULL, 'title', NULL), if(instructor IS NULL, 'instructor', NULL)]
               ELSE [if(op = 'insert' AND (student_id IS NULL OR course_id IS NULL), 'reference', NULL)]
           END, lambda name: name IS NOT NULL AND (op = 'insert' OR op = 'patch' AND list_contains(set_fields, name))) AS nulled
    FROM (SELECT DISTINCT * FROM school_changes)
    WHERE entity IN ('student', 'course', 'enrollment') AND op IN ('insert', 'patch', 'delete') AND record_id IS NOT NULL
),
replay (entity, record_id, step, present) AS (
    SELECT entity, record_id, step, false FROM steps WHERE step = 1
    UNION ALL
    SELECT entity, record_id, step + 1, if(present, op != 'delete', op = 'insert' AND nulled = [])
    FROM replay JOIN steps USING (entity, record_id, step)
)
SELECT seq, entity, op, record_id,
       CASE WHEN op = 'insert' AND present THEN 'duplicate_id' WHEN op != 'insert' AND NOT present THEN 'not_found'
            WHEN nulled != [] THEN 'missing_field' ELSE 'applied' END AS outcome
FROM replay JOIN steps USING (entity, record_id, step)
