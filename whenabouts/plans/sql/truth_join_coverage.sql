-- Every title on either side of the label join, and what becomes of it.
-- uses: clean_articles, build_truth
SELECT title, coalesce(n, 0) AS articles, coalesce(len(truth_years), 0) AS truth_count,
       CASE WHEN truth_count = 0 THEN 'article_only'
            WHEN articles > 0 THEN 'matched'
            WHEN title IN (SELECT a.title FROM assemble_articles a) THEN 'redirect'
            ELSE 'truth_only' END AS status
FROM (SELECT title, count(*) AS n FROM clean_articles GROUP BY title) FULL JOIN build_truth USING (title)
