-- uses: text_term_counts
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index FROM text_term_counts GROUP BY term
