-- The lines that belong to an article.
-- uses: ordered_lines
SELECT article_id, line_id, line FROM ordered_lines WHERE article_id IS NOT NULL
