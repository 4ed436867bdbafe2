-- Years signed by their own mention's era.
-- uses: mentions_of(clean_lines)
SELECT id, CASE WHEN pattern_no = 1 THEN -year ELSE year END AS signed_year, 5 AS radius FROM mentions_of_clean_lines
