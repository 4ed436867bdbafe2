-- What each pattern finds, and how much of it is near a true year.
-- uses: mentions_of(clean_lines), build_labelled
SELECT pattern_no::INT AS pattern_no, count(id) AS mentions, count(DISTINCT id) AS articles,
       count(is_near) AS labelled_mentions, count(*) FILTER (is_near) AS near_truth,
       near_truth / nullif(labelled_mentions, 0) AS near_share
FROM range(1, 12) AS patterns(pattern_no)
LEFT JOIN (SELECT id, pattern_no, list_min([abs(abs(y) - year) FOR y IN truth_years]) <= 5 AS is_near
           FROM mentions_of_clean_lines LEFT JOIN build_labelled ON id = article_id) USING (pattern_no)
GROUP BY pattern_no
