-- The clean articles whose centre differs in rows of (id, centre), and whether each centre is right.
-- uses: dated_articles, build_truth
SELECT a.article_id, a.title, was.centre AS old_centre, now.centre AS new_centre,
       list_min([abs(y - was.centre) FOR y IN truth_years]) <= 5 AS old_hit,
       list_min([abs(y - now.centre) FOR y IN truth_years]) <= 5 AS new_hit
FROM clean_articles a
LEFT JOIN dated_articles was ON was.article_id = a.article_id
LEFT JOIN {input} now ON now.id = a.article_id
LEFT JOIN build_truth truth ON truth.title = a.title
WHERE was.centre IS DISTINCT FROM now.centre
