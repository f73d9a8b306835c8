WITH checked AS (
    SELECT DISTINCT seq, split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) AS address,
           CASE WHEN student_name IS NULL OR email IS NULL THEN 'missing_field'
                WHEN regexp_matches(email, '[\s\pZ\x0b\x1c-\x1f\x85]')
                  OR NOT regexp_full_match(email, '[^@]+@[^@.]+(\.[^@.]+)+') THEN 'bad_email' END AS flaw
    FROM school_changes WHERE entity = 'student' AND op = 'insert'
),
decided AS (
    SELECT *, flaw IS NULL AND row_number() OVER (PARTITION BY flaw, address ORDER BY seq) = 1 AS accepted FROM checked
)
SELECT seq, coalesce(flaw, if(accepted, 'inserted', 'duplicate_email')) AS outcome,
       if(accepted, row_number() OVER (PARTITION BY accepted ORDER BY seq), NULL) AS new_student_id,
       if(accepted, address, NULL) AS stored_email, if(accepted, true, NULL) AS is_active
FROM decided
