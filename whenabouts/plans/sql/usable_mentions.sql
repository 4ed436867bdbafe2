-- The mentions that have a year.
-- uses: years_of(clean_lines)
SELECT id AS article_id, mention_no, line_no, pattern_no, year, signed_year
FROM years_of_clean_lines
WHERE year IS NOT NULL
