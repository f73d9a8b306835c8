-- Every ordered pair of different documents, by brute force.
-- uses: text_term_counts
WITH norms AS (SELECT doc_id, sqrt(sum(term_count * term_count)) AS norm FROM documents
               LEFT JOIN text_term_counts USING (doc_id) GROUP BY ALL),
dots AS (
    SELECT a.doc_id AS low, b.doc_id AS high, sum(a.term_count * b.term_count) AS dot
    FROM text_term_counts a JOIN text_term_counts b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY ALL
)
SELECT a.doc_id, b.doc_id AS other, coalesce(dot / (a.norm * b.norm), 0) AS similarity
FROM norms a JOIN norms b ON a.doc_id != b.doc_id
LEFT JOIN dots ON low = least(a.doc_id, b.doc_id) AND high = greatest(a.doc_id, b.doc_id)
