-- The lines outside the reference sections.
-- uses: assign_lines_to_articles, cut_articles
SELECT article_id, line_id, line
FROM ordered_lines
JOIN assign_lines_to_articles USING (article_id, line_id)
JOIN (SELECT article_id, len(kept) AS kept_lines FROM cut_articles) USING (article_id)
WHERE line_no < kept_lines
