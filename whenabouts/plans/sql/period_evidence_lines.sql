-- The line of each article with the most mentions inside its period.
-- uses: usable_mentions, dated_articles
SELECT article_id, title, m.line_no, line, count(*) AS supporting
FROM usable_mentions m
JOIN dated_articles USING (article_id)
JOIN clean_lines l ON l.id = article_id AND l.line_no = m.line_no
WHERE abs(signed_year - centre) <= 5
GROUP BY article_id, title, m.line_no, line
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY supporting DESC, m.line_no) = 1
