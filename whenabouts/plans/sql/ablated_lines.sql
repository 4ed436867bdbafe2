-- The lines of the labelled articles, once for each pattern to drop; 0 drops none.
-- uses: clean_lines, build_labelled
SELECT {'article_id': id, 'dropped': choice} AS id, line_no, line, months, choice AS dropped
FROM clean_lines, range(12) AS choices(choice)
WHERE clean_lines.id IN (SELECT article_id FROM build_labelled)
