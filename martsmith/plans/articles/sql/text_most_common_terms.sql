-- uses: text_term_counts
SELECT row_number() OVER (ORDER BY sum(term_count) DESC, term)::INT AS rank_no, term, sum(term_count)::BIGINT AS occurrences
FROM text_term_counts GROUP BY term QUALIFY rank_no <= 100
