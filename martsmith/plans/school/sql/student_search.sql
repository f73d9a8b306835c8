-- uses: roster_students
SELECT search_text, student_id, name AS student_name
FROM roster_students, unnest(['ra', 'ção', '12']) searches (search_text)
WHERE contains(lower(name), search_text) OR student_id::VARCHAR = search_text
