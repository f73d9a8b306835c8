-- uses: article_top_similar
SELECT * FROM article_top_similar WHERE doc_id = (SELECT min(doc_id) FROM documents)
