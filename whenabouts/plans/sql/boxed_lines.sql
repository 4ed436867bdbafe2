-- The lines of the clean articles that lie in a closed infobox.
-- uses: clean_lines
SELECT DISTINCT l.*
FROM clean_lines l
JOIN (SELECT a.id, a.line_no AS opening, min(b.line_no) AS closing
      FROM clean_lines a JOIN clean_lines b ON a.id = b.id AND a.line_no < b.line_no
      WHERE starts_with(a.line, '{{Infobox') AND starts_with(b.line, '}}')
      GROUP BY a.id, a.line_no) box ON l.id = box.id AND l.line_no BETWEEN opening AND closing
