SELECT doc_id, term, count(*) AS term_count
FROM (
    SELECT doc_id, unnest(regexp_extract_all(
        regexp_replace(lower(text), '\p{Nd}|[^\pL\pN_\s\pZ\x0b\x1c-\x1f\x85]', '', 'g'), '[\pL\pN_]+')) AS term
    FROM documents
)
GROUP BY ALL
