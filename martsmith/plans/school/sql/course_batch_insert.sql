SELECT seq, if(accepted, 'inserted', 'missing_field') AS outcome,
       if(accepted, row_number() OVER (PARTITION BY accepted ORDER BY seq), NULL) AS new_course_id, title, instructor
FROM (
    SELECT DISTINCT seq, title, instructor, title IS NOT NULL AND instructor IS NOT NULL AS accepted
    FROM school_changes WHERE entity = 'course' AND op = 'insert'
)
