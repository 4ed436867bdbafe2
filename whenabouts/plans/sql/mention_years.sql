-- The year of every mention, and that year signed by its article's era.
-- uses: years_of(clean_lines)
SELECT id AS article_id, mention_no, year, CASE WHEN pattern_no = 1 THEN 'BC' ELSE 'AD' END AS own_era, signed_year
FROM years_of_clean_lines
