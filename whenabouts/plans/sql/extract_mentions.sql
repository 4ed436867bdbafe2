-- Every mention in the clean articles.
-- uses: mentions_of(clean_lines)
SELECT id AS article_id, mention_no, line_no, pattern_no, mention FROM mentions_of_clean_lines
